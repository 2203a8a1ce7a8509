"""Operators that prepare text for language-model training, and the queries built on them.

Each module holds one operator with its general interface; ``queries`` applies them to the
``documents``, ``conversations`` and ``embeddings`` tables of a folder. Nothing outside
this package depends on it.
"""
