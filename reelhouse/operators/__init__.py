"""Skew-safe relational operators that Spark does not provide."""
