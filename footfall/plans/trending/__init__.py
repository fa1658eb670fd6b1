"""Trending items and URLs over sliding windows."""
