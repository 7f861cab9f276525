"""Operators that prepare web-scale text for training language models.

Each module holds one operator, which takes and returns DataFrames or columns,
and a ``run_*`` function that applies it to the tables of a folder.
"""
