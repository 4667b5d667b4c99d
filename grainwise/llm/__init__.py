"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Each operator reads only its documented input
columns and ignores any others, regardless of their names.
"""
