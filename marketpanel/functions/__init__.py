"""Column expressions for text parsing, code lookups, month arithmetic and safe ratios."""
