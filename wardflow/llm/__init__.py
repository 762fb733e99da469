"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise, null text is treated
as empty, words are delimited by ASCII whitespace, and extra columns are ignored or passed through unchanged,
regardless of their names. Nothing else in the library depends on this package.
"""
