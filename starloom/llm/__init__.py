"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. The warehouse does not depend on
this package.
"""
