"""DataFrame transformations that process all symbols at once."""
