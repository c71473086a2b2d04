"""Preparation of training text for language models: operators over documents, pages, conversations and vectors.

Every operator takes DataFrames and column names, reads only the columns it is told to, and
documents what nulls, empty texts, ties and repeated rows give. `jobs` runs them over stored tables.
"""
