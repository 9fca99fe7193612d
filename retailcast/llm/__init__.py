"""Preparation of text and chat corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames.
``jobs`` applies them to the tables of a data folder.
"""
