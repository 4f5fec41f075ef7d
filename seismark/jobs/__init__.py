"""Batch jobs that write to an event store. Each is safe to retry after a failure."""
