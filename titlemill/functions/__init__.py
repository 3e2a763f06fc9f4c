"""Column expressions for text, missing values, JSON, time and vectors."""
