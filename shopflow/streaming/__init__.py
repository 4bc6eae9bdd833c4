"""Structured Streaming jobs: the batch jobs kept current as logs and lines arrive."""
