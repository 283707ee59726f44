"""Jobs that land a release, build its outputs and update stored data across releases."""
