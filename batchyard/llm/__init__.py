"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function that takes DataFrames and
parameters and returns a DataFrame, and the query that applies it to the
``documents`` or ``embeddings`` table of a folder.  Texts may be null, empty or
very long; columns that an operator does not name are ignored.
"""
