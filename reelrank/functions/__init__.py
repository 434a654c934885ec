"""Column expressions: text rules for titles and dates, and vector arithmetic."""
