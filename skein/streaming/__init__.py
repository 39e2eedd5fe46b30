"""Incremental versions of the totals jobs on Structured Streaming."""
