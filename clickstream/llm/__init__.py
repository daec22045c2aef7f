"""Operators for preparing text corpora: quality, safety, duplicates, search and tokens.

Nothing else in the library imports this subpackage; it can be left out of an installation.
"""
