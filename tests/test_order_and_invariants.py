"""Sorted reports come back in their promised order, and results that must
agree with each other do."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corvid import catalog
from corvid.plans import  text


def test_title_split_sorted_by_id(spark, sf001):
    ids = [r[0] for r in catalog.title_year_split(spark, sf001).collect()]
    assert ids == sorted(ids)


def test_least_connected_by_name_descending(spark, sf001):
    names = [r[1] for r in catalog.least_connected_nodes(spark, sf001).collect()]
    present = [n for n in names if n is not None]
    assert present == sorted(present, reverse=True)
    assert names[len(present):] == [None] * (len(names) - len(present))


def test_counts_add_up(spark, sf001):
    ratings = spark.read.parquet(os.path.join(sf001, "movie_ratings.parquet"))
    hist = catalog.rating_histogram(spark, sf001).agg(F.sum("count")).first()[0]
    assert hist == ratings.count()
    unicode_sum = catalog.word_count_unicode(spark, sf001).agg(F.sum("count")).first()[0]
    assert unicode_sum == catalog.token_total(spark, sf001).first()[0]
    reasons = catalog.ratings_rejection_summary(spark, sf001).agg(F.sum("n_rows")).first()[0]
    assert reasons == ratings.count()
    assert catalog.distinct_movie_count(spark, sf001).first()[0] == \
        catalog.popular_movies(spark, sf001).count()
    links = catalog.undirected_degree(spark, sf001).agg(F.sum("degree")).first()[0]
    edges = catalog.graph_edge_list(spark, sf001).where("src != dst")
    n_links = edges.select(F.least("src", "dst"), F.greatest("src", "dst")).distinct().count()
    assert links == 2 * n_links
    trimmed = {r[0]: r[1] for r in catalog.node_degrees_trimmed(spark, sf001).collect()}
    raw = {r[0]: r[1] for r in catalog.node_degrees(spark, sf001).collect()}
    assert all(c <= raw[i] for i, c in trimmed.items())
