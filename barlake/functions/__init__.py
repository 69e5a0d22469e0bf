"""Column expressions for timestamps, calendars and numbers, all independent of the session time zone."""
