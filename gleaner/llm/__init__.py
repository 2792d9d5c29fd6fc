"""Preparing text corpora for language models: extraction, filtering,
de-duplication, mixing, tokenising and search."""
