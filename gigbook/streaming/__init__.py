"""Structured Streaming versions of the load, the quarantine and counters."""
