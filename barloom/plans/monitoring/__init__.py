"""Drift, model quality and the promotion gate."""
