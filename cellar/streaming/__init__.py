"""Structured Streaming jobs over landed log files, topics and feed fragments."""
