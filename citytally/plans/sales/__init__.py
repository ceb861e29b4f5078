"""Customer counts and revenue per product, computed from a purchase log."""
