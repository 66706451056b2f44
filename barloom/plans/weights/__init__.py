"""Index holdings and weights."""
