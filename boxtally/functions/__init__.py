"""Column expressions over equation text, SQL text and amounts."""
