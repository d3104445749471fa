"""DataFrame transformations designed to keep partitions balanced under key skew."""
