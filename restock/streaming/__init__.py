"""Incremental intake of newly listed lake files with Structured Streaming."""
