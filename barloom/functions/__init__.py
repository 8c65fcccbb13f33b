"""Column expressions for parsing and transforming raw values."""
