"""Audit logic, implemented as DataFrame transformations."""
