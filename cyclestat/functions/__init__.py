"""Column expressions for trip cleaning and reports."""
