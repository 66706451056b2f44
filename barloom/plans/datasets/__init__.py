"""Indicators, labels, thresholds and splits."""
