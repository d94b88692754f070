"""Preparing text for model training: cleaning, de-duplicating, mixing, encoding and searching.

Each module holds one operator with a DataFrame interface; ``jobs`` applies them to a
folder of tables. Nothing outside this package depends on it.
"""
