"""Provider downloads and CSV archives."""
