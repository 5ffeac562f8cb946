"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the query that applies it to a landed
``documents`` table. Nothing else in the library imports this subpackage.
"""
