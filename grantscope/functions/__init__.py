"""Column expressions for timestamps, resource names and JSON strings."""
