"""Reusable DataFrame transformations for cleaning, reporting and auditing, plus their shared helpers."""
