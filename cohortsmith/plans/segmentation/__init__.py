"""User segmentation: scoring, grading and clustering."""
