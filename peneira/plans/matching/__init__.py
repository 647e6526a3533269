"""Entity resolution jobs that match records and spellings referring to the same person or place."""
