"""Operators for preparing language-model training data from document and embedding tables.

Each module holds one operator with a general interface over DataFrames; ``jobs``
applies them to a folder of input tables.
"""
