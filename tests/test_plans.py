"""The physical plans: pruned and filtered scans, no Python in the core
analyses, a broadcast where the lookup promises one, one scan where one
suffices."""

from __future__ import annotations

import pytest

from corvid import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Every batch analysis except those with a function of their own, which Spark
# has no built-in for, and those that run rounds while being built (graph
# iterations, the rating model), which are checked elsewhere.
SKIP = {"graph_core_numbers", "embedding_neighbours", "movie_titles_folded", "movie_rating_sample", "page_links", "spelling_candidates", "similar_movies",
        "degrees_of_separation", "connected_components", "graph_pagerank", "movie_recommendations"}
BATCH = sorted(name for name, fn in vars(catalog).items()
               if callable(fn) and not name.startswith(("_", "stream_")) and name not in SKIP
               and getattr(fn, "__module__", "") == "corvid.catalog")


def test_batch_analyses_are_listed():
    assert len(BATCH) >= 60


@pytest.mark.parametrize("name", BATCH)
def test_plans_run_without_python(spark, sf001, name):
    text = plan(getattr(catalog, name)(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_titled_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(catalog.movie_ratings_titled(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    df = catalog.station_min_temp(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<station_id:string,measure:string,value:float>" in text
    assert "PushedFilters: [IsNotNull(measure), EqualTo(measure,TMIN)]" in text


def test_station_extremes_scans_once(spark, sf001):
    text = plan(catalog.station_extremes(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert "SortAggregate" not in text


def test_sittings_shuffle_ratings_once(spark, sf001):
    assert plan(catalog.user_rating_sessions(spark, sf001)).count("Exchange") == 1
