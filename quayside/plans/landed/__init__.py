"""Jobs that process the landed tables."""
