"""Streaming and incremental batch jobs that keep marts and features up to date."""
