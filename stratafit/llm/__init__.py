"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns and
read no other columns. Filters return the retained rows with all input columns preserved.
"""
