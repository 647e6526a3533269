"""Previews of individual load steps on full raw tables, for debugging which step changed a value and how."""
