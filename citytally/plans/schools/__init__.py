"""School test scores aggregated by borough and by transit line."""
