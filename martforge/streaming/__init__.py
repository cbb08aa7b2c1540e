"""Marts kept current from arriving files with Structured Streaming."""
