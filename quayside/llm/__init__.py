"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read
only the columns they require, so extra columns never cause name collisions. Null text is treated
as empty, and text is never truncated. Nothing else in the library depends on this package.
"""
