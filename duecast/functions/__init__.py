"""Column expressions: numbers, categories and dates."""
