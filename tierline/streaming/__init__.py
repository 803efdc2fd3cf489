"""Structured Streaming versions of the collection, tiering and geocoding jobs."""
