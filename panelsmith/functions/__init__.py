"""Column expressions: text parsing, period arithmetic and rounding."""
