"""Operators that prepare text for language-model training. Nothing else in the library depends on them.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Null text is always treated as empty.
Operators that add columns overwrite input columns of the same names and pass all others through.
"""
