"""Batch jobs that read input paths, update the store or publish outputs, and log row counts."""
