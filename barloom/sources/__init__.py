"""Readers, parsers and writers for files and raw payloads."""
