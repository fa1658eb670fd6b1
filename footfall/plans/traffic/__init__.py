"""Traffic analytics: visitor counts, time and location breakdowns, and site navigation."""
