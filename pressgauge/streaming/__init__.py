"""Structured Streaming jobs.

Each `start_*` function takes a `Sink` and returns a running query. When restarted with the same
sink, the query resumes from its checkpoint and applies each batch exactly once.
"""
