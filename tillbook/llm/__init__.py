"""Text corpus preparation for language model training: filtering, deduplication, tokenization and data layout.

Each document is a row with an integer ``doc_id`` and a ``text`` column. See README.md in this directory for usage.
"""
