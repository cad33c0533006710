"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and packing."""
