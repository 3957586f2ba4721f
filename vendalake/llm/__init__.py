"""Preparing text for language-model training: archives, filters, duplicates, tokens, shards."""
