"""Preparation of language-model training data from tables of documents.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to a folder of tables.
"""
