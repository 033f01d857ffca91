"""Operators for landed tables: profiling, data quality rules, keys, lineage and reconciliation."""
