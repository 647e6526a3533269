"""Cleaning and type conversion for each record type. These are pure transformations; the plans handle writes."""
