"""SQL over registered views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def unique_view_name(prefix: str) -> str:
    """A temporary-view name no other caller uses."""
    return f"{prefix}_{uuid.uuid4().hex}"


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Run ``query`` (with ``{view}`` standing for the view's name) over ``df``
    registered as temporary view ``view``.  The view is dropped once the
    query is analysed; the result keeps its plan."""
    df.createOrReplaceTempView(view)
    try:
        result = spark.sql(query.replace("{view}", view))
        result.schema  # analysed now, while the view exists
    finally:
        spark.catalog.dropTempView(view)
    return result
