"""Structured Streaming versions of the zone jobs, reading from folders of delivered files."""
