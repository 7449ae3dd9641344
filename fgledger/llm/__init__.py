"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function on DataFrames, and a thin
job ``(spark, root) -> DataFrame`` that applies it to the ``documents`` table
under ``root``.
"""
