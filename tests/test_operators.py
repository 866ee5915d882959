"""Operators against direct computations on small rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from corvid.operators.spreading import spread


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_small_helpers(spark):
    from corvid.functions import (count_separators, format_line, map_lookup, split_fields,
                                  tokenize_ascii, tenths_to_units, round_half_up, safe_divide)
    from corvid.sources.files import rows_to_frame
    from pyspark.sql import Row
    df = spark.createDataFrame([("a.b..c", "x", 10)], "s string, k string, n int")
    row = df.select(split_fields(F.col("s"), ".").alias("f"), split_fields(F.col("s"), ".", 2).alias("g"),
                    tokenize_ascii(F.lit("Ab-cD ")).alias("t"), count_separators(F.col("s"), "\\.+").alias("c"),
                    map_lookup({"x": "ex"}, F.col("k")).alias("m"), map_lookup({"y": "why"}, F.col("k")).alias("m2"),
                    format_line("%s=%d", F.col("k"), F.col("n")).alias("line"),
                    tenths_to_units(F.lit(323)).alias("c323"), round_half_up(F.lit(2.675), 2).alias("r"),
                    safe_divide(F.col("n"), F.lit(0)).alias("d")).first()
    assert row["f"] == ["a", "b", "", "c"] and row["g"] == ["a", "b..c"]
    assert row["t"] == ["ab", "cd", ""] and row["c"] == 2
    assert (row["m"], row["m2"], row["line"]) == ("ex", None, "x=10")
    assert (row["c323"], row["r"], row["d"]) == (32.3, 2.68, None)
    frame = rows_to_frame(spark, spark.sparkContext.parallelize([Row(id=1, name="a"), Row(id=2, name="b")]))
    assert frame.count() == 2 and set(frame.columns) == {"id", "name"}


def test_tasks_follow_the_rows(spark):
    rows = spark.range(10)
    assert spread(rows, 50_000_000, "id").rdd.getNumPartitions() == 50
    assert sorted(r.id for r in spread(rows, 10, "id").collect()) == list(range(10))
    # More rows than one task for every core should hold are never left to fewer tasks.
    cores = spark.sparkContext.defaultParallelism
    assert "REPARTITION_BY_NUM" in spread(rows, (cores + 1) * 1_000_000, "id")._jdf.queryExecution().toString()
