"""Preparing text for language-model training: duplicates, quality, toxicity,
language, mixing, packing, token files, chat formatting and vector search.

Operators take and return DataFrames; ``queries`` applies each of them to the
tables of a folder. Text work inside tasks runs on whole Arrow batches.
"""
