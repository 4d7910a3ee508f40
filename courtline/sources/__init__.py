"""Sources: stored feeds, landed CSV folders and their streams."""
