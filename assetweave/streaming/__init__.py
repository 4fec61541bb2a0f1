"""Incremental (Structured Streaming) loads of the landed feeds."""
