"""Ad performance and app install attribution."""
