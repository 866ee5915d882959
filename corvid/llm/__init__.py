"""Operators that turn raw web text into training data for language models.

Each module holds one operator with a general DataFrame interface and, where
it helps, the report built on it over a folder of Parquet tables.  Text work
that Spark's own functions cannot express runs as NumPy over Arrow batches
inside Spark tasks; partitioning, joins, grouping and shuffles are Spark's.
"""
