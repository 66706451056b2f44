"""Bar store cleaning, maintenance, data quality and quotes."""
