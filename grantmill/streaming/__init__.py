"""Research database tables that are updated incrementally from streaming sources."""
