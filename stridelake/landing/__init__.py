"""The landing zone: load raw JSON lines with pinned schemas and profile the delivered data."""
