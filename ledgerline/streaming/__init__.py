"""Incremental (Structured Streaming) versions of per-key summaries."""
