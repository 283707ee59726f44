"""The 32 tables of the research database, as lazy plans over the source tables."""
