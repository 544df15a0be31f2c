"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
operators preserve all other columns, overwrite any that share a name with an output column, and
treat null text as an empty string. Nothing else in the library depends on this package.
"""
