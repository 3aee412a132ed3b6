"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package.  Every operator takes and
returns DataFrames; ``queries`` applies each one to the tables of a folder.
"""
