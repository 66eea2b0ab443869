"""Preparation of text corpora for training language models.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to a folder of tables.
"""
