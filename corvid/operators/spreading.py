"""Tasks of a steady size, however large a table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A task that gathers this many distinct rows needs a few hundred megabytes.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys``, for an aggregate that finds many groups of them.

    Such an aggregate shrinks its input little.  So rows are dealt first, instead
    of being gathered by every task that reads a file, and the number of tasks
    follows ``rows``, an upper bound of the rows of ``df``.  Only where one task
    for every core is enough is it left to Spark, which goes by bytes and so
    would put several million short rows into one task."""
    spark = df.sparkSession
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks <= min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)
