"""Preparation of text collections for training language models.

Each module holds one operator on DataFrames of documents or web pages; see
``jobs`` for the operators applied to whole tables with production settings.
"""
