"""Operators for preparing text corpora: deduplication, filtering, mixing, sharding and tokens.

Each module holds one operator over DataFrames with its own parameters; ``queries`` applies the
operators to the tables of a data folder.
"""
