"""Column expressions: text, numbers, classification rules and display formats."""
