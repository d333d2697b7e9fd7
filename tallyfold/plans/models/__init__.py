"""Statistical models for the regional data and the sales database."""
