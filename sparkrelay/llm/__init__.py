"""Preparing text corpora for training: filters, classifiers, tokens, shards and near-duplicates.

Each module holds one operator as a function from DataFrame to DataFrame and a
thin job over a folder of tables.  Nothing else in the library imports this
subpackage.
"""
