"""Structured Streaming jobs for the live ride feed and incoming trip files."""
