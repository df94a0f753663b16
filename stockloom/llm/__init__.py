"""Prepare text corpora for language model training: filter, deduplicate, score, tokenize, pack.

Operators take DataFrames; `jobs` applies each to a directory of tables. This package uses the
library's shared helpers, and nothing else in the library depends on it.
"""
