"""Operators that prepare text corpora for training language models.

Each module holds one operator, from DataFrames to DataFrames. ``kernels`` has the numeric code that
runs inside their tasks, and ``jobs`` applies them to the tables of a corpus folder.
"""
