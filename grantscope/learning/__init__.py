"""Models trained on access and activity data."""
