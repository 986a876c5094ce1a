"""Tree classifiers for explaining segments, with model validation and comparison utilities."""
