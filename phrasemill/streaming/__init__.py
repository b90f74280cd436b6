"""Structured Streaming versions of the ingest, the weighted index and the lookups."""
