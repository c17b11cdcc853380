"""Streaming ingestion from a landing folder.

The streams use no watermarks, because any past day may be restated. Every micro-batch is
idempotent, so restarting from the checkpoint neither loses nor duplicates rows.
"""
