"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of one folder. Nothing else in the library imports this subpackage.
"""
