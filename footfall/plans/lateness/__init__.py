"""Analysis of late and out-of-order events and their impact on streaming jobs."""
