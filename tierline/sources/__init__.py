"""Readers for the raw tables and writers for extracts, scores and audiences."""
