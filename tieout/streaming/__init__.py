"""Streaming jobs that update tables incrementally as batches and files arrive.

A ledger must not drop late-arriving lines, so none of these jobs uses a watermark. Results are independent of
arrival order and micro-batch boundaries, and a restart neither loses nor duplicates data.
"""
