"""Column expressions for parsing tags, handling timestamps and rendering playlist text."""
