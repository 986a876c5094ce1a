"""Ingestion and cleaning of the raw exports."""
