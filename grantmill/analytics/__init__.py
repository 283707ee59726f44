"""Reports on patents, classes, assignees, inventors and citations."""
