"""I/O for source folders, CSV files, report folders, scratch storage and stored tables."""
