"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to the landed ``documents`` and ``pages`` tables. Nothing outside
this subpackage depends on it.
"""
