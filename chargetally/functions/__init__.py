"""Column expressions: text, dates, billing modifiers and CSV syntax."""
