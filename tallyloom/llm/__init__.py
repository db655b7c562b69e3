"""Operators that prepare text corpora for training language models.

Each module implements one DataFrame operator, and ``queries`` applies them to full tables. Documents have
``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
