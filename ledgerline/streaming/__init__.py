"""Structured Streaming jobs.

Transactions may arrive weeks late and must still be counted, so these jobs do not use watermarks.
State is stored in Parquet tables updated by each micro-batch, and batch replays are idempotent.
"""
