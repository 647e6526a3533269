"""Structured Streaming jobs. Each ``start_`` function takes streaming DataFrames and returns its running query.

No job uses a watermark, because late rows must not be dropped. All jobs resume from their checkpoint and tag
every write with its micro-batch ID, so replaying a batch after a restart is idempotent.
"""
