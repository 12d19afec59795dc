"""Incremental loads built on Structured Streaming.

The source may deliver duplicates and arbitrarily late rows, so a watermark cannot bound the state.
Each job therefore persists its state in tables rather than on the executors. Every micro-batch is
a single idempotent transaction, so a job can restart from any point without losing or duplicating
rows.
"""
