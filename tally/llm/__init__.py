"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them to the
``documents``, ``labels`` and ``embeddings`` tables of a data folder.
"""
