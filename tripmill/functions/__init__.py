"""Column expressions that never raise on invalid input or depend on the session time zone."""
