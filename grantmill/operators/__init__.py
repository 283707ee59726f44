"""General-purpose DataFrame operators that tolerate key skew."""
