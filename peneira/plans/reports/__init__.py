"""Selection process and student reports built from the cleaned records."""
