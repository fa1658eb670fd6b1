"""Structured Streaming jobs.

Each job owns a directory containing its checkpoint, state and output, and exposes two commands:
``live_...`` runs it against a live source, and the other replays a stored table through it.
"""
