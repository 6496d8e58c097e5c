"""Preparing text corpora for training: sharding, deduplication, scoring, mixing and encoding.

Every operator takes a DataFrame with at least an integer ``doc_id`` and a string
``text`` column (names can be changed by argument) and returns a DataFrame. Unless
an operator's docstring says otherwise: a null text counts as empty, rows may
repeat, other columns pass through, and a new column replaces one of its name.
"""
