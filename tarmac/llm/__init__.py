"""Preparation of text corpora for language-model training.

Operators are DataFrame functions that take column names as parameters; ``jobs``
applies them to the tables of one folder (``documents``, ``benchmark``, ``labels``).
"""
