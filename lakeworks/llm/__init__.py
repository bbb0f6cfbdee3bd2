"""Operators for preparing language-model training text: cleaning, deduplication, tokens, shards."""
