"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function over DataFrames and a ``run_*`` function that applies
it to the tables of a data folder.  Nothing outside this subpackage imports it.
"""
