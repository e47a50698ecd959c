"""Corpus operators for language-model training data: scoring, filtering, deduplication and mixing."""
