"""Structured Streaming versions of the loading, replication and monitoring jobs."""
