"""Streams fed file by file, stopped and restarted from their checkpoint,
end with the batch answers: nothing lost, nothing counted twice."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.plans import purchases, ratings, text, viewers, weather
from corvid.sources.snapshots import merge_snapshot
from corvid.streaming import analyses as streams
from corvid.streaming import sessions
from corvid.streaming.runner import (parquet_stream, read_result, run_appending, run_closing_windows,
                                     run_upserting)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def slices(spark, tables_dir, name, n):
    """The table cut into ``n`` row-ordered slices (by position in the file)."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = indexed.approxQuantile("_i", [i / n for i in range(1, n)], 0.0)
    edges = [None] + bounds + [None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_i") > lo)
        if hi is not None:
            cond = cond & (F.col("_i") <= hi)
        out.append(indexed.where(cond).drop("_i"))
    return df.schema, out


def arrive(piece, folder, k):
    piece.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"arrival-{k:03d}"))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def run_in_two_sessions_of_arrivals(spark, small, tmp_out, name, build, keys):
    schema, pieces = slices(spark, small, name, 4)
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "ckpt")
    for k, piece in enumerate(pieces[:2]):
        arrive(piece, landing, k)
    src = parquet_stream(spark, landing, schema, glob="*.parquet", files_per_batch=1,
                         recursive=True)
    run_upserting(build(src), keys, table, ckpt)
    for k, piece in enumerate(pieces[2:], start=2):
        arrive(piece, landing, k)
    src = parquet_stream(spark, landing, schema, glob="*.parquet", files_per_batch=1,
                         recursive=True)
    run_upserting(build(src), keys, table, ckpt)
    return read_result(spark, table, build(src).schema)


def test_word_count_survives_restart(spark, small, tmp_out):
    got = run_in_two_sessions_of_arrivals(spark, small, tmp_out, "book_lines", streams.word_count, ["word"])
    raw = spark.read.parquet(os.path.join(small, "book_lines.parquet"))
    assert bag(got) == bag(text.word_count(raw))


def test_spend_and_extremes_survive_restart(spark, small, tmp_out):
    got = run_in_two_sessions_of_arrivals(spark, small, os.path.join(tmp_out, "a"), "purchase_records",
                                          streams.customer_spend, ["customer_id"])
    raw = spark.read.parquet(os.path.join(small, "purchase_records.parquet"))
    assert bag(got) == bag(purchases.customer_spend(raw))
    got = run_in_two_sessions_of_arrivals(spark, small, os.path.join(tmp_out, "b"), "station_readings",
                                          streams.station_measure_extremes, ["station_id", "measure"])
    raw = spark.read.parquet(os.path.join(small, "station_readings.parquet"))
    assert bag(got) == bag(weather.station_measure_extremes(raw))


def test_hourly_windows_include_late_rows(spark, small, tmp_out):
    schema, pieces = slices(spark, small, "movie_ratings", 3)
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ckpt")
    for k, piece in enumerate(pieces):
        arrive(piece, landing, k)
        src = parquet_stream(spark, landing, schema, glob="*.parquet", files_per_batch=1,
                             recursive=True)
        got = run_closing_windows(streams.hourly_rating_counts(src), streams.open_hourly_counts, out, ckpt)
        # Every hour appears once: closed hours are never emitted again.
        assert got.count() == got.select("window_start").distinct().count()
    raw = spark.read.parquet(os.path.join(small, "movie_ratings.parquet"))
    valid, _ = ratings.validate_ratings(raw)
    want = (valid.groupBy(F.date_trunc("hour", "rated_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    assert bag(got) == bag(want)


def test_dedupe_and_ingest_deliver_each_row_once(spark, small, tmp_out):
    schema, pieces = slices(spark, small, "movie_ratings", 3)
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    out, typed, quarantine = (os.path.join(tmp_out, x) for x in ("out", "typed", "quarantine"))
    for k, piece in enumerate(pieces):
        arrive(piece, landing, k)
        # Each arrival is followed by a restart from the same checkpoints.
        src = parquet_stream(spark, landing, schema, glob="*.parquet", files_per_batch=1,
                         recursive=True)
        run_appending(streams.first_arrivals(src), out, os.path.join(tmp_out, "c1"))
        run_appending(streams.typed_ratings(src), typed, os.path.join(tmp_out, "c2"))
        run_appending(streams.rejected_ratings(src), quarantine, os.path.join(tmp_out, "c3"))
    raw = spark.read.parquet(os.path.join(small, "movie_ratings.parquet"))
    assert bag(spark.read.parquet(out)) == bag(raw.distinct())
    assert bag(spark.read.parquet(typed)) == bag(ratings.ratings_ingest_validate(raw))
    valid, _ = ratings.validate_ratings(raw)
    assert spark.read.parquet(quarantine).count() + valid.count() == raw.count()


def test_replayed_micro_batch_is_merged_once(spark, tmp_out):
    root = os.path.join(tmp_out, "t")
    batch = spark.createDataFrame([("a", 2)], "k string, n long")
    merge_snapshot(spark, root, spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), ["k"], 0)
    for _ in range(2):
        merge_snapshot(spark, root, batch, ["k"], 1)
    assert bag(read_result(spark, root, batch.schema)) == [("a", 2), ("b", 1)]


def test_stream_job_over_a_landing_folder(spark, small, tmp_out):
    from corvid.streaming.jobs import run_stream_job
    from corvid.sources.snapshots import read_snapshot
    _, pieces = slices(spark, small, "book_lines", 2)
    landing = os.path.join(tmp_out, "landing")
    out = os.path.join(tmp_out, "out")
    for k, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(os.path.join(tmp_out, f"w{k}"))
        for f in os.listdir(os.path.join(tmp_out, f"w{k}")):
            if f.endswith(".parquet"):
                os.makedirs(landing, exist_ok=True)
                os.link(os.path.join(tmp_out, f"w{k}", f), os.path.join(landing, f"{k}-{f}"))
        run_stream_job(spark, "word-count", landing, out)
    raw = spark.read.parquet(os.path.join(small, "book_lines.parquet"))
    assert bag(read_snapshot(spark, os.path.join(out, "table"))) == bag(text.word_count(raw))


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_out):
    from corvid import catalog
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "movie_ratings.parquet"))
    source.repartition(3).write.parquet(os.path.join(tmp_out, "movie_ratings.parquet"))
    got = catalog.stream_rating_histogram(spark, tmp_out)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, catalog.rating_histogram(spark, tmp_out).collect()), key=repr)


def test_sessions_are_corrected_by_late_ratings(spark, tmp_out):
    """Ratings of made-up users arrive out of order, over restarts."""
    minute = lambda user, movie, rating, m: (user, movie, rating, str(1_600_000_000 + 60 * m))
    arrivals = [
        [minute(" 1", "10", 4.0, 0), minute("1", "11", 3.0, 50), minute("2", "10", 5.0, 0), minute("2", "x", 5.0, 9)],
        # Joins both sittings of user 1; the copy changes nothing.
        [minute("1", "12", 2.0, 25), minute("1", "10", 4.0, 0), minute("2", "10", 4.0, 30)],
        # Comes before a delivered sitting and takes its place.
        [minute("2", "12", 1.0, -10), minute("2", "12", 1.5, 500), (None, "1", 1.0, "5")],
    ]
    landing, table, ckpt = (os.path.join(tmp_out, x) for x in ("landing", "table", "ckpt"))
    schema = spark.createDataFrame([], "user_id string, movie_id string, rating float, rated_at string").schema
    for k, rows in enumerate(arrivals):
        arrive(spark.createDataFrame(rows, schema), landing, k)
        src = parquet_stream(spark, landing, schema, glob="*.parquet", files_per_batch=1, recursive=True)
        changes = sessions.user_sessions(src)
        run_upserting(changes, ["user_id", "session_start"], table, ckpt)
        found = read_result(spark, table, changes.schema).where("n_ratings > 0")
        so_far = spark.createDataFrame([row for some in arrivals[:k + 1] for row in some], schema)
        assert bag(found) == bag(viewers.user_rating_sessions(ratings.ratings_ingest_validate(so_far)).select(found.columns))
    assert sorted(r["n_ratings"] for r in found.collect()) == [1, 1, 2, 3]


def test_users_of_one_group_keep_their_own_sittings():
    # Rows made up for the test: user, second, movie, half stars.
    rated = np.array([[1, 0, 7, 2], [1, 60, 7, 4], [1, 4000, 8, 6], [2, 4001, 8, 10]])
    assert sessions.sittings(rated, 1800).tolist() == [
        [1, 0, 60, 2, 1, 6], [1, 4000, 4000, 1, 1, 6], [2, 4001, 4001, 1, 1, 10]]
