"""Structured Streaming jobs over file streams, with exactly-once batch sinks."""
