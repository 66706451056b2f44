"""DataFrame transformations over a single long-format table of bars."""
