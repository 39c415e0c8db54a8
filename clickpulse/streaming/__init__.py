"""Structured Streaming forms of intraday ingest and the live reports."""
