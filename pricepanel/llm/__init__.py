"""Operators that turn a text corpus into training data for language models.

Each module holds one operator as functions from DataFrames to DataFrames; `jobs` applies them to
the stored tables `documents`, `embeddings`, `pages` and `conversations`.
"""
