"""Column expressions for delimited text, composite keys and deterministic random draws."""
