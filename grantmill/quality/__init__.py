"""Data quality checks for a release, and audits of how the build handles the issues."""
