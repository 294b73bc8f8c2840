"""Preparation of text and vectors for training language models.

Each module holds one operator over DataFrames; `queries` holds the jobs that
apply them to whole tables. Nothing else in the library imports this package.
"""
