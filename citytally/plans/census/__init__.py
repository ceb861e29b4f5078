"""A decision tree that predicts a person's income category from age and education."""
