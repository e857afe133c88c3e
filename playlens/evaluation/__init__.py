"""Error metrics, hit rates and cluster scores."""
