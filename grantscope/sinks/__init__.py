"""Idempotent writers that can be rerun or restarted without creating duplicates."""
