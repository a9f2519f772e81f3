"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents or vectors. Operators take DataFrames
and return DataFrames; ``run_*`` functions read the tables of a folder and apply an operator
with its production parameters.
"""
