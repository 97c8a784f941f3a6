"""Operators that prepare text and embeddings for training language models.

Every operator takes and returns DataFrames with any extra columns the caller
has; ``queries`` applies each one to a folder of tables.  Nothing else in the
library imports this package.
"""
