"""Corpus word counts, plus tokenization and keyword extraction for business descriptions."""
