"""Writers: stored tables, catalog tables, relational databases and delimited files."""
