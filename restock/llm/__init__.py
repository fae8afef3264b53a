"""Preparing text corpora for language-model training: filters, deduplication, mixing and sharding.

Each module holds one operator from DataFrames to a DataFrame; ``queries`` applies them to the
tables of a folder. Nothing else in restock imports this package.
"""
