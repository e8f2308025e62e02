"""Column expressions: parsing, shaping and calendar arithmetic."""
