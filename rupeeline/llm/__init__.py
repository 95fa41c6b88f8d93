"""Operators for preparing large text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or vectors;
``corpus_queries`` applies them to a folder of tables.  Nothing else in the
library imports this package.
"""
