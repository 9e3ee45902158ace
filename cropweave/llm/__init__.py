"""Text preprocessing for language model training: filtering, deduplication, scrubbing and packing.

A *document* is a row with a bigint ``doc_id`` and a ``text``. Nothing else in the library imports
this package.
"""
