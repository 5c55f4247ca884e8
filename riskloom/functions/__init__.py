"""Column expressions: everything that can be worked out from one row."""
