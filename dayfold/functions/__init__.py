"""Column expressions and their supporting value types."""
