"""Column expressions for text, HTML, JSON parsing and seeded random numbers."""
