"""Reusable DataFrame operators.  Each takes column names, so it works on any table."""
