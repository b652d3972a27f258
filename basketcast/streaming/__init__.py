"""Structured Streaming versions of ingest, the cart rule and behaviour counts."""
