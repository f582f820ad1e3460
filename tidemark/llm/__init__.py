"""Operators for preparing language-model training data: tokens, quality, duplicates, mixing, search."""
