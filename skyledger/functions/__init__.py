"""Column expressions and window frames shared across operators."""
