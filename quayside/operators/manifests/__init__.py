"""Run manifests: resolve and validate their tasks, load and catalog the files, and write the audit log."""
