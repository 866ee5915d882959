"""Parquet tables, one folder or file per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables the analyses read, with the columns each carries.
RAW_TABLES = {
    "movie_ratings": ("user_id", "movie_id", "rating", "rated_at"),
    "movie_titles": ("movie_id", "title", "genres"),
    "friend_profiles": ("id", "name", "age", "num_friends"),
    "purchase_records": ("customer_id", "item_id", "amount"),
    "station_readings": ("station_id", "obs_date", "measure", "value",
                         "m_flag", "q_flag", "s_flag", "obs_time"),
    "graph_lines": ("value",),
    "graph_names": ("id", "name"),
    "book_lines": ("value",),
}


# Column types of the raw tables, for readers that cannot take them from a
# file (a stream started on an empty folder).
RAW_SCHEMAS = {
    "movie_ratings": "user_id STRING, movie_id STRING, rating FLOAT, rated_at STRING",
    "movie_titles": "movie_id BIGINT, title STRING, genres STRING",
    "friend_profiles": "id BIGINT, name STRING, age INT, num_friends INT",
    "purchase_records": "customer_id STRING, item_id STRING, amount DOUBLE",
    "station_readings": ("station_id STRING, obs_date INT, measure STRING, value FLOAT, "
                         "m_flag STRING, q_flag STRING, s_flag STRING, obs_time STRING"),
    "graph_lines": "value STRING",
    "graph_names": "id STRING, name STRING",
    "book_lines": "value STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` as Parquet.

    Nothing is read until an action runs; Catalyst prunes the columns a plan
    does not use and pushes its filters into the scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))
