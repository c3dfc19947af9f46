"""Text corpus preparation for language model training: filtering, deduplication, search, tokenization and packing.

Nothing else in the library imports this subpackage.
"""
