"""Reusable DataFrame transformations. Each operates on all instruments at once."""
