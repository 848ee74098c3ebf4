"""General-purpose DataFrame algorithms that are robust to key skew."""
