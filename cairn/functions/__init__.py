"""Column expressions: bands and signals, money, time, event identity and JSON fields."""
