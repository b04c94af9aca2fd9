"""DataFrame transformations that turn positional sheet rows into the county-year panel."""
