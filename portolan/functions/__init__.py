"""Column expressions: display labels and number formats."""
