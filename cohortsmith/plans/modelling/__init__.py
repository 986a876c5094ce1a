"""Classifiers that explain segments, and the scores derived from them."""
