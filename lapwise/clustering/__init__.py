"""Session features, k-means, nearest neighbours and DBSCAN clustering."""
