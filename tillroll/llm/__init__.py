"""Operators that prepare a corpus for training language models. Nothing else in the package depends on them.

Input documents need at least ``doc_id`` and ``text`` columns. Words are delimited by ASCII whitespace, and null text is
treated as an empty string.
"""
