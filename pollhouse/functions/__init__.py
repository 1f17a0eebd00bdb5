"""Column expressions for strict casts, JSON and CSV parsing, and calendar periods."""
