"""Daily loads: extract, clean, validate, quarantine, then overwrite or append to the target."""
