"""Corpus preparation for language model training: extract, filter, deduplicate, mix and pack.

Documents are DataFrames with ``doc_id`` (bigint) and ``text``. No operator assumes that ids are
unique or non-null, and null text is treated as empty. Operators read only the columns that they
reference; those that return documents pass all other columns through unchanged.
"""
