"""Statistical models for polling data."""
