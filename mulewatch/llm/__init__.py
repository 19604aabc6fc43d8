"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Scoring operators return only
their own columns and filters return only the input columns, so extra columns never cause name collisions. Null text is
treated as empty, and invalid UTF-8 as U+FFFD. Texts are never truncated: a task processes about 2 MB at a time, or a
single text if it is larger. Nothing else in the library depends on this package.
"""
