"""Column expressions for numbers, dates and text."""
