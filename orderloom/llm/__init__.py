"""Corpus preprocessing for language model training: filtering, deduplication, search, tokenization and sharding.

Nothing else in the library depends on this package.
"""
