"""Tables laid out along two columns: every filter reads a small share."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corvid import catalog
from corvid.sources.clustered import read_clustered, write_clustered


def largest_share_beside(table, column):
    """Over all values of ``column``, the greatest share of rows read without having it."""
    rows = [tuple(r) for r in table.groupBy("file_id").agg(F.min(column), F.max(column), F.count("*")).collect()]
    total = sum(r[3] for r in rows)
    return max((sum(n for _, low, high, n in rows if low is not None and low <= value <= high) - own) / total
               for value, own in table.where(F.col(column).isNotNull()).groupBy(column).count().collect())


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_readings_are_found_in_few_files(spark, data_root, name):
    folder = os.path.join(data_root, name)
    table = catalog.station_readings_clustered(spark, folder).cache()
    assert sorted(map(repr, table.drop("file_id").collect())) == sorted(map(repr, catalog.weather_ingest_validate(spark, folder).collect()))
    assert table.select("file_id").distinct().count() <= 256
    assert largest_share_beside(table, "station_id") <= 0.25
    assert largest_share_beside(table, "obs_date") <= 0.25


def test_hot_values_and_a_rerun(spark, tmp_out):
    """Half of all rows are of one station, and a third of one day."""
    k = F.col("id")
    rows = spark.range(6000).select(F.when(k % 2 == 0, "hot").otherwise(F.concat(F.lit("s"), k % 97)).alias("station_id"),
                                    F.when(k % 3 == 0, 7).otherwise(k * 31 % 365).cast("int").alias("obs_date"))
    for part in (rows.limit(50), rows):
        write_clustered(part, tmp_out, "station_id", "obs_date", 64)
    table = read_clustered(spark, tmp_out, rows.schema)
    assert table.count() == 6000 and table.select("file_id").distinct().count() <= 64
    assert max(largest_share_beside(table, c) for c in rows.columns) <= 0.35
