"""Model training, comparison and promotion."""
