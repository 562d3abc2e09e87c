"""Structured Streaming versions of the ingest, fact build and running reports."""
