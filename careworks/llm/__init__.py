"""Preparation of training text for language models: scoring, filtering,
near-duplicate and repeated-passage removal, benchmark decontamination,
license scans, source mixing, chat formatting, and whitening and compression
of embeddings.

Each module holds one operator over DataFrames and, where it has one, the
job that applies it to a folder of tables. ``words`` and ``scratch`` are
their shared helpers. Nothing outside this package imports it.
"""
