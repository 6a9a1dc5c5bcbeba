"""Corpus preparation for language model training: filtering, deduplication, scoring, tokenization and archiving."""
