"""Index signals, signal attribution and signal history."""
