"""Models that impute missing values in a release or predict future outcomes."""
