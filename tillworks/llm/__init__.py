"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Operators select only the
columns they need, so extra columns never cause name collisions. Nothing else in Tillworks imports
this package, and it is the only part that runs Python on the executors.
"""
