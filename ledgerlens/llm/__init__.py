"""Preparing text corpora for training language models.

Each module holds one operator over tables of documents, pages or conversations.
Nothing else in the library depends on this subpackage.
"""
