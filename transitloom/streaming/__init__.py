"""Structured Streaming jobs over feed tables that arrive as files."""
