"""Operators that prepare text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and the query that applies it to the
corpus tables of a folder. Nothing else in the library imports this subpackage.
"""
