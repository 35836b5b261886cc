"""Reports across coins: rankings, indices and co-movement."""
