"""Analyze past runs using their audit events."""
