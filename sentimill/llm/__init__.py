"""Operators that prepare large text corpora for training language models.

Each module holds one operator that works on DataFrames and, at its end, the
query that applies it with production parameters to a folder of tables.  The
rest of the library does not depend on this package.
"""
