"""Structured Streaming jobs over the landing table and the mobile-money source."""
