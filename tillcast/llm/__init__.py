"""Text corpus preprocessing for language model training: extraction, filtering, deduplication, tokenization and search.

Nothing else in tillcast depends on this subpackage.
"""
