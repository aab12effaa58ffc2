"""Structured Streaming jobs over landed deliveries and API responses."""
