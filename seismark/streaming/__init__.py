"""Structured Streaming jobs.

Every job checkpoints its progress and state and writes idempotently, so a batch replayed after a crash
is counted once. ``interval`` is the trigger interval in seconds; with None, a job processes all available
data and stops. No job sets a watermark by default, because late events must still be counted.
"""
