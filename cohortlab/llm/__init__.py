"""Preparing text corpora for training language models.

Operators take DataFrames with the columns of ``documents`` (``doc_id, text,
lang, source, n_chars``) or ``pages`` and work on any Spark cluster: exact and
near duplicates, repeated passages, quality rules, language identification,
secret scans, source mixing, packing, sharding and web archives. ``reports``
holds the jobs that run them over the tables of a folder.
"""
