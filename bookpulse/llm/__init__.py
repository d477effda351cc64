"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`bookpulse.llm.queries`
runs every operator on the tables of a data folder.  Nothing else in the
library imports this package.
"""
