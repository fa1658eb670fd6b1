"""Data sources: stored tables, text files, message topics and lookup files."""
