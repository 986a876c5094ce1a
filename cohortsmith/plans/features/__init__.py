"""Per-user feature tables, and the transforms that prepare them for clustering."""
