"""Readers with explicit schemas for input tables, raw exports and directory trees."""
