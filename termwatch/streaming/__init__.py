"""Structured Streaming jobs that incrementally update tables as records arrive.

Teachers enter attendance months late and those records still count, so no job uses a watermark to
drop late data. Each job owns a folder with its ``table`` and its ``checkpoint``. Micro-batches are
committed by batch ID, so replaying one after a restart is idempotent.
"""
