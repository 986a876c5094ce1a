"""Profiling statistics for the feature tables, used for exploratory analysis and charts."""
