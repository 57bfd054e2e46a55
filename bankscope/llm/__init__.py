"""Operators that prepare large text collections for training language models.

Each module holds one operator: a function from a table of documents (or vectors) to a result
keyed by id. The operators read only the id and text columns they are given, so further columns,
whatever their names, never clash. ``jobs`` applies them to a folder of tables.
"""
