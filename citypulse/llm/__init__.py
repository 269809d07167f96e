"""Preparing text corpora for training language models.

Each module is one operator over DataFrames: near and exact deduplication, web
archives, personal data, toxicity, vector search, token files, source mixing,
sequence packing and chat transcripts. ``jobs`` runs them over stored tables.
"""
