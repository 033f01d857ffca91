"""Jobs that inspect delivered files."""
