"""Storage utilities for the cluster's shared file system."""
