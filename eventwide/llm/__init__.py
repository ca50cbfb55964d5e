"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame and column names and returns a DataFrame. It reads only the named
columns, so other columns may have any names.
"""
