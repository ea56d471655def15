"""Operators that prepare text for language-model training: deduplication, filtering, archiving, packing.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to
the stored tables.  Nothing outside this subpackage depends on it.
"""
