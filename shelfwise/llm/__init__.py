"""Preparation of text corpora for training language models.

Each module holds one operator with a general DataFrame interface;
``corpus_queries`` applies the operators to whole corpus tables.
"""
