"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator with its own general interface; ``queries`` has the entry points
that apply them to a dataset folder.  Nothing else in the library imports this package.
"""
