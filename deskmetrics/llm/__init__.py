"""Preparing text corpora for language-model training, on Spark DataFrames.

Each module holds one operator: a function from DataFrames to DataFrames.
``jobs`` applies them to the stored tables.
"""
