"""Column expressions that trigger no shuffles or actions and ignore the session time zone."""
