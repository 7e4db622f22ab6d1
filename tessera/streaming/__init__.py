"""Incremental jobs over unbounded inputs with Structured Streaming."""
