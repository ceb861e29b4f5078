"""Consumer complaints by product, year and company."""
