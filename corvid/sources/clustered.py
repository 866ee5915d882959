"""Tables laid out along two columns at once.

Files are cut into slabs by the first column and within a slab by the second.
Parquet keeps the least and greatest value of every column per file, so a
filter on either column alone skips most files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corvid.sources.snapshots import append_batch, committed_batches, read_latest_batch
from corvid.sources.staging import stage


def write_clustered(df: DataFrame, root: str, first: str, second: str, max_files: int = 256) -> None:
    """Store ``df`` as the current table at ``root``, in at most ``max_files`` files.

    Earlier tables there stay as its history; readers see the newest complete
    one.  Ranges are cut by rows, so a frequent value of one column is spread
    over the other."""
    slabs = max(1, math.isqrt(max_files))
    # Written between the steps, since Spark samples its input to find the ranges.
    cut = stage(stage(df, "unclustered").repartitionByRange(slabs, first, second)
                .withColumn("_slab", F.spark_partition_id()), "slabs")
    ordered = cut.repartitionByRange(max_files, "_slab", second, first).drop("_slab")
    append_batch(ordered, root, max(committed_batches(df.sparkSession, root), default=-1) + 1)


def read_clustered(spark: SparkSession, root: str, schema: StructType, file_id: str = "file_id") -> DataFrame:
    """The current table at ``root``, with the name of every row's file."""
    return read_latest_batch(spark, root, schema).select("*", F.col("_metadata.file_name").alias(file_id))
