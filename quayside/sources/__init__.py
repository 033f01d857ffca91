"""Readers: delimited files, manifests, audit logs and the tables that describe them."""
