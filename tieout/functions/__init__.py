"""Column expressions for cleaning text, dates and amounts."""
