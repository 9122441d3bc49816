"""Operators for preparing text corpora: scanning, de-duplication, filtering,
scoring, mixing, packing and vector search.

Each module holds one operator with its own general interface and a small
query function of ``(spark, tables_dir)`` that applies it to a whole table.
"""
