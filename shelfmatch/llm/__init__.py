"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames, and ``jobs`` applies them to a directory of tables. Nothing
else in the library depends on this package.
"""
