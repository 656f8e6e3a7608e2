"""Structured Streaming jobs over landed telemetry and note files."""
