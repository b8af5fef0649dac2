"""Preparation of text corpora for language-model training.

Operators take and return DataFrames: language identification, exact, substring
and near-duplicate removal, document fingerprints, personal data, URL filters,
web archives, source mixing, tokenization, whitened embeddings, and conversations as a
prefix trie or formatted for training.  ``jobs`` holds ready-made jobs over the tables
``documents`` and ``pages``.
"""
