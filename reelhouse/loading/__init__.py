"""Bulk loads with database-style insert semantics for types, keys and defaults."""
