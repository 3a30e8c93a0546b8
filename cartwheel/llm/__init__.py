"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` reads the
tables of a dataset folder and applies them.
"""
