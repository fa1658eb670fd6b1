"""Data ingestion and export: parsing raw lines, merging, validating and exporting."""
