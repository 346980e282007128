"""Streaming: Structured Streaming jobs over arriving order rows and delivered files."""
