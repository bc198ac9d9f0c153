"""Structured Streaming ingest of landed file releases."""
