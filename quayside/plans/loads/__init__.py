"""Jobs that load a feed into a table."""
