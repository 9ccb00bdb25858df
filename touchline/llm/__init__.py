"""Text corpus preparation for language model training: scoring, filtering, deduplication and packing.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` and ignore all other columns.
Nothing else in the library depends on this subpackage.
"""
