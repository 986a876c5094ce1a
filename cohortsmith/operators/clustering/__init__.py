"""Clustering and cluster evaluation. Clusters are always numbered by ascending centroid."""
