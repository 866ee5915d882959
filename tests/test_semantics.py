"""Semantics pinned on small rows built here: rounding, tie rules,
tokenizers, degree counting, title splitting, lookups and counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corvid.operators import graph as g
from corvid.plans import graph, people, purchases, text, weather

RATINGS = "user_id string, movie_id string, rating float, rated_at string"
READINGS = ("station_id string, obs_date int, measure string, value float, m_flag string, "
            "q_flag string, s_flag string, obs_time string")


def rows(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]


def test_mean_rounds_half_up(spark):
    df = spark.createDataFrame([(1, "a", 30, f) for f in (1, 0, 0, 0, 0, 0, 0, 0)],
                               "id long, name string, age int, num_friends int")
    assert rows(people.avg_friends_by_age(df)) == [(30, 0.125)]
    assert rows(people.avg_friends_by_age_rounded(df)) == [(30, 0.13)]
    exact = spark.createDataFrame([(214.625,)], "v double")
    assert exact.select(F.round("v", 2)).first()[0] == 214.63


def test_age_range_is_inclusive_and_ordered(spark):
    df = spark.createDataFrame([(i, "n", a, 1) for i, a in enumerate([20, 19, 13, 12, None, 13])],
                               "id long, name string, age int, num_friends int")
    got = rows(people.people_in_age_range(spark, df, 13, 19, view="range_test"))
    assert [(r[0], r[2]) for r in got] == [(2, 13), (5, 13), (1, 19)]


def test_spend_is_exact_and_largest_first(spark):
    df = spark.createDataFrame([("a", "1", 0.10), ("a", "2", 0.20), ("b", "3", 5.00),
                                (None, "4", 1.0), ("c", "5", None)],
                               "customer_id string, item_id string, amount double")
    assert rows(purchases.customer_spend(df)) == [("b", 5.0), (None, 1.0), ("a", 0.3), ("c", None)]


def test_weather_extremes_tie_rules_and_scaling(spark):
    df = spark.createDataFrame(
        [("S", 1, "TMIN", -50.0), ("S", 2, "TMIN", 120.0), ("S", 3, "TMAX", 100.0),
         ("S", 4, "PRCP", 900.0), ("T", 1, "TMIN", 323.0), ("T", 2, "TMAX", 323.0),
         ("U", 1, "tmin ", -999.0), ("U", 2, "TMIN", None)],
        "station_id string, obs_date int, measure string, value float")
    ext = dict((r[0], r[1:]) for r in rows(weather.station_extremes(df)))
    assert ext["S"] == ("TMIN", 12.0, "TMIN", -5.0)
    assert ext["T"] == ("TMAX", 32.3, "TMIN", 32.3)
    assert "U" not in ext
    per_measure = rows(weather.station_measure_extremes(df), ["station_id", "measure"])
    assert per_measure == [("S", "TMAX", 10.0), ("S", "TMIN", -5.0), ("T", "TMAX", 32.3),
                           ("T", "TMIN", 32.3), ("U", "TMIN", None)]
    assert rows(weather.station_min_temp(df), ["station_id"]) == [
        ("S", -50.0, "TMIN"), ("T", 323.0, "TMIN"), ("U", None, "TMIN")]


def test_tokenizers(spark):
    lines = spark.createDataFrame([("The café, the end.",), ("",)], "value string")
    assert rows(text.word_count(lines)) == [("caf", 1), ("end", 1)]
    uni = {r[0]: (r[1], r[2]) for r in rows(text.word_count_unicode(lines))}
    assert uni == {"café": ("caf", 1), "end": ("end", 1), "": ("", 2), "the": ("the", 2)}
    assert text.token_total(lines).first()[0] == 6
    words = spark.createDataFrame([("Größe don't",)], "value string")
    assert sorted(r[0] for r in text.word_count(words).collect()) == ["don", "e", "gr", "t"]


def test_bigrams_stay_within_lines(spark):
    lines = spark.createDataFrame([("a b a b",), ("b",), ("",), ("A, b!",)], "value string")
    assert rows(text.bigram_count(lines), ["first", "second"]) == [("a", "b", 3), ("b", "a", 1)]


def test_degrees_count_tokens(spark):
    lines = spark.createDataFrame([("1 2 3",), ("1 3",), ("2 1",), ("4 ",), ("",)], "value string")
    assert rows(g.line_degrees(lines), ["id"]) == [("", 0), ("1", 3), ("2", 1), ("4", 1)]
    assert rows(g.line_degrees_trimmed(lines), ["id"]) == [("1", 3), ("2", 1), ("4", 0)]
    names = spark.createDataFrame([("2", "B"), ("4", "D"), ("4", "C")], "id string, name string")
    degrees = g.line_degrees(lines.where("value != ''"))
    assert rows(graph.least_connected_nodes(degrees, names)) == [("4", "D", 1), ("4", "C", 1),
                                                                ("2", "B", 1)]
    assert rows(graph.min_degree_summary(degrees)) == [(1, 2)]
    top = graph.most_connected_node(degrees, names)
    assert rows(top) == [("1", None, 3)]
    assert graph.most_connected_message(top).first()[0] == "Most popular hero is  with 3 of connections"


def test_edge_list_and_links(spark):
    lines = spark.createDataFrame([(" 1  2 2 1 ",), ("2 3",), ("5",), ("   ",)], "value string")
    assert rows(g.edge_list(lines), ["src", "dst"]) == [("1", "1", 1), ("1", "2", 2), ("2", "3", 1)]
    links = g.undirected_links(g.edge_list(lines))
    assert rows(g.undirected_degree(links), ["id"]) == [("1", 1), ("2", 2), ("3", 1)]
    assert sorted(r[0] for r in g.graph_nodes(lines).collect()) == ["1", "2", "3", "5"]


def test_any_field_match_is_exact(spark):
    df = spark.createDataFrame(
        [("S", 1, "PRCP", 1.0, "TMIN", None, None, None), ("S", 1, "tmin", 1.0, None, None, None, None),
         ("S", 1, "TMAX", 1.0, None, None, None, None), ("TMAX ", 1, "X", 1.0, "", "", "", "")],
        READINGS)
    assert sorted(r[2] for r in weather.any_field_temperature_rows(df).collect()) == ["PRCP", "TMAX"]


def test_weather_dates_must_exist(spark):
    df = spark.createDataFrame([(20000229,), (20010229,), (20001301,), (2000101,), (None,), (20231231,)],
                               "d int")
    got = [r[0] for r in df.select(weather.observation_date(F.col("d"))).collect()]
    assert [str(x) if x else None for x in got] == ["2000-02-29", None, None, None, None, "2023-12-31"]
