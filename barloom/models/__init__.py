"""Training, persistence and inference for the five-action classifiers."""
