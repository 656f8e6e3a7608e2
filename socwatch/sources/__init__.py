"""Readers and writers for telemetry, text, the session table and the cell store."""
