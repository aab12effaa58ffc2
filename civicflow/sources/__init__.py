"""Readers for the raw sources: files, request keys, API responses, JDBC."""
