"""Preparation of language-model training data: near-duplicates, mixing, filters and token output."""
