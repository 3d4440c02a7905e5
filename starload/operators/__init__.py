"""Reusable DataFrame operators, parameterized by column name and independent of the store's schema."""
