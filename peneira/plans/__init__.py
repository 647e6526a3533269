"""Job definitions.

Each job has an entry point taking ``(spark, data_dir)`` that runs on a directory of raw tables and returns the result.
For jobs that write output, the entry point writes to scratch space; a companion function takes the real targets.

Each package's ``sql`` module defines the equivalent DuckDB queries, which the tests use as a reference.
"""
