"""Prepare a text corpus for training language models.

Operators are DataFrame transformations, and ``jobs`` applies each to its input table. An operator
that adds columns overwrites input columns with the same names and leaves the others unchanged.
Nothing else in the library depends on this package.
"""
