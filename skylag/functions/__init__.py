"""Reusable column expressions: lateness, status flags, rates, rounding, text matching."""
