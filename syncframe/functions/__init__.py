"""Column expressions for sync statuses, JSON values and documents, timestamps and table names."""
