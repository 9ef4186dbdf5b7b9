"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own general interface; ``jobs`` applies them to the
landed tables. Nothing outside this package imports it.
"""
