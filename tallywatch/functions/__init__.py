"""Column expressions, date and time utilities, and DataFrame helpers shared by all other packages."""
