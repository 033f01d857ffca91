"""Jobs that analyze the audit logs."""
