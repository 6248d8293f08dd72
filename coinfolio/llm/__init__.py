"""Operators that prepare text for training language models.

Each module holds one operator as a function over DataFrames; ``reports``
applies them to the tables of a data folder.  Texts are split into words by
byte classes (``words``), whole and without samples or caps.
"""
