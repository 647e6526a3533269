"""Jobs that report how the cleaners affect the data and help improve the cleaning rules."""
