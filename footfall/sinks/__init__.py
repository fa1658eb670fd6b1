"""Data sinks: tables, text files, a database and the console."""
