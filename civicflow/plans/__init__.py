"""Multi-step jobs that land, conform, validate and publish tables."""
