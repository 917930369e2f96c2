"""I/O for files, the catalog, stored tables and landing data."""
