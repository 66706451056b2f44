"""Per-symbol predictions and request serving."""
