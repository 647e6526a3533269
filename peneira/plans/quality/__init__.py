"""Audits and profiling that detect data quality issues in the sources, before a load or despite a successful one."""
