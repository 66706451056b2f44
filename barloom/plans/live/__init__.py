"""Streaming jobs run by replaying logged events."""
