"""Structured Streaming jobs for data that arrives while a campaign is under way."""
