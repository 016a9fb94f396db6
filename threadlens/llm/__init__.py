"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and the query function ``(spark, root)`` that applies it to a
folder of Parquet tables.
"""
