"""Column expressions for date and time arithmetic, coded fields and CSV parsing."""
