"""Column expressions and small helpers, all independent of the session time zone."""
