"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents or pages;
``queries`` applies them to the stored tables.
"""
