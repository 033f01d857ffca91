"""Inspect incoming files before loading to detect their encoding, layout, duplicates and source feed."""
