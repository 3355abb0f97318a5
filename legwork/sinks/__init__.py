"""Writers for request files, staged segments, published data sets and tables."""
