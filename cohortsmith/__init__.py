"""Engagement marts, user features and user segments for a social polling app, built on Spark."""

__version__ = "0.1.0"
