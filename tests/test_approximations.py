"""Sketch-based answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

import pytest

from corvid import catalog
from corvid.plans import text


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_viewers_within_bounds(spark, tables):
    ratings = spark.read.parquet(os.path.join(tables, "movie_ratings.parquet"))
    exact = ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("d"))
    both = catalog.approx_distinct_viewers(spark, tables).join(exact, "movie_id").collect()
    assert len(both) == exact.count()
    errors = [abs(r["approx_viewers"] - r["d"]) for r in both]
    assert all(e <= 0.10 * r["d"] for e, r in zip(errors, both))
    close = sum(1 for e, r in zip(errors, both) if e <= 0.05 * r["d"])
    assert close >= 0.99 * len(both)


def test_quantiles_within_rank_error(spark, tables):
    ratings = spark.read.parquet(os.path.join(tables, "movie_ratings.parquet"))
    values = {}
    for r in ratings.where("rating IS NOT NULL").select("movie_id", "rating").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    got = {r[0]: (r[1], r[2]) for r in catalog.approx_rating_quantiles(spark, tables).collect()}
    for movie, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, answer in zip((0.5, 0.9), got[movie]):
            target = math.ceil(q * n)
            lo, hi = target - 0.01 * n - 1, target + 0.01 * n + 1
            positions = [i + 1 for i, v in enumerate(vals) if v == answer]
            assert positions and positions[0] <= hi and positions[-1] >= lo, (movie, q, answer)
    assert all(v == (None, None) for m, v in got.items() if m not in values)


def test_top_words_within_error(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "book_lines.parquet"))
    exact = {r[0]: r[1] for r in text.word_count(lines).collect()}
    total = sum(exact.values())
    e = 0.001 * total
    got = {r[0]: r[1] for r in catalog.approx_top_words(spark, tables).collect()}
    assert len(got) == min(100, len(exact))
    c100 = sorted(exact.values(), reverse=True)[99]
    for w, c in got.items():
        assert abs(c - exact[w]) <= e
        assert exact[w] >= c100 - 2 * e
    for w, c in exact.items():
        if c >= c100 + 2 * e:
            assert w in got


def test_top_words_of_evenly_spread_text(spark):
    """5,000 words once each still give a full list; counts are within the error."""
    lines = spark.createDataFrame([(" ".join(f"w{k}" for k in range(5000)),)], "value string")
    found = text.approx_top_words(lines).collect()
    assert len({r["word"] for r in found}) == 100
    assert all(0 <= r["approx_count"] <= 6 for r in found)


def test_distinct_words_within_two_percent(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "book_lines.parquet"))
    exact = text.unicode_tokens(lines).select(F.count_distinct("word")).first()[0]
    approx = catalog.approx_distinct_words(spark, tables).first()[0]
    assert abs(approx - exact) <= 0.02 * exact
