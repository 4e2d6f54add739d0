"""Structured Streaming jobs: exactly-once landing and a continuous key-based refresh."""
