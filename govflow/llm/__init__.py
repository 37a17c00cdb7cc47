"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents; ``jobs`` applies them
to the ``documents`` table of a folder.
"""
