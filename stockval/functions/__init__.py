"""Column expressions: exact money arithmetic, feed parsing and deterministic random values."""
