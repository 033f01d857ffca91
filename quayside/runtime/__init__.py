"""Utilities for running jobs on a cluster: shared storage, staged results, and skew-resistant joins and windows."""
