"""Feed-agnostic DataFrame operators. None shuffles all rows for a key to a single task."""
