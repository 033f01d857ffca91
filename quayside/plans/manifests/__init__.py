"""Jobs that validate, read and run manifests."""
