"""Analyses of small made-up tables whose answers were worked out by hand."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from corvid.plans import graph, people, purchases, ratings, text, weather


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def valid(spark):
    return spark.createDataFrame([
        (1, 10, 4.0, datetime(2020, 1, 31, 23, 59, 59)), (1, 10, 5.0, datetime(2020, 2, 1)),
        (1, 11, 3.0, datetime(2020, 2, 10)), (2, 10, 2.0, datetime(2020, 2, 10))],
        "user_id bigint, movie_id bigint, rating float, rated_at timestamp")


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([
        (10, "Alpha (1999)", "Drama|Comedy"), (11, "Beta  Two (2001)", "Drama||Drama"), (12, " Alpha (1999) ", None),
        (13, None, "Drama")], "movie_id bigint, title string, genres string")


def test_ratings_by_user_month_and_star(valid):
    assert rows(ratings.user_activity_summary(valid)) == [
        (1, 3, 2, 4.0, datetime(2020, 1, 31, 23, 59, 59), datetime(2020, 2, 10)),
        (2, 1, 1, 2.0, datetime(2020, 2, 10), datetime(2020, 2, 10))]
    assert rows(ratings.monthly_rating_counts(valid)) == [
        (date(2020, 1, 1), 1, 1, 1, 4.0), (date(2020, 2, 1), 3, 2, 2, pytest.approx(10 / 3))]
    assert rows(ratings.movie_rating_distribution(valid)) == [
        (10, 0, 0, 0, 1, 0, 0, 0, 1, 0, 1), (11, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0)]


def test_ratings_with_titles(valid, titles):
    best = (1, 10, "Alpha (1999)", 3, pytest.approx(11 / 3))
    assert rows(ratings.top_movies_min_votes(valid, titles, 1)) == [best, (2, 11, "Beta  Two (2001)", 1, 3.0)]
    assert rows(ratings.top_movies_min_votes(valid, titles, 2)) == [best]
    assert rows(ratings.ratings_by_release_year(valid, titles)) == [(1999, 1, 3, pytest.approx(11 / 3)), (2001, 1, 1, 3.0)]
    assert rows(ratings.genre_rating_summary(valid, titles)) == [("Comedy", 1, 3, pytest.approx(11 / 3)), ("Drama", 2, 4, 3.5)]
    assert rows(ratings.movie_title_duplicates(titles)) == [("Alpha", 1999, 2, 10, 12)]


def test_drift_shares_the_middle_rating(spark):
    current = spark.createDataFrame([(1, m, r, datetime(2020, 1, m)) for m, r in ((3, 4.0), (1, 1.0), (2, 2.0))],
                                    "user_id bigint, movie_id bigint, rating float, rated_at timestamp")
    assert rows(ratings.user_rating_drift(current, 2)) == [(1, 2, 1.5, 3.0, 1.5)]


def test_temperatures_of_raw_readings(spark):
    made = [("S1", "TMAX", 251.0), ("S1", "TMAX", 300.0), ("S1", "TMIN", -15.0), ("S1", "PRCP", 999.0), ("S2", "TMIN", 40.0)]
    readings = spark.createDataFrame(made, "station_id string, measure string, value float")
    assert rows(weather.station_min_max_outer(readings)) == [("S1", 30.0, -1.5), ("S2", None, 4.0)]
    assert rows(weather.station_value_lists(readings)) == [
        ("S1", "TMAX", [25.1, 30.0]), ("S1", "TMIN", [-1.5]), ("S2", "TMIN", [4.0])]
    assert rows(weather.weather_global_extremes(readings)) == [(-1.5, 30.0)]


@pytest.fixture(scope="module")
def checked(spark):
    new_year = date(2020, 1, 1)
    return spark.createDataFrame([
        ("S", new_year, "TMAX", 100.0), ("S", new_year, "TMIN", 20.0), ("S", new_year, "TMIN", 10.0),
        ("S", date(2020, 1, 5), "PRCP", 25.0), ("S", date(2020, 1, 6), "PRCP", 0.0), ("S", date(2020, 2, 1), "TMAX", 50.0),
        ("S", date(2022, 1, 1), "TMAX", 300.0)], "station_id string, obs_date date, measure string, value float")


def test_checked_readings_of_a_station(checked):
    first, last = date(2020, 1, 1), date(2022, 1, 1)
    assert rows(weather.station_coverage(checked)) == [("S", first, last, 5, 2, 3, 0, 2, 0, 0)]
    assert rows(weather.station_daily_range(checked)) == [("S", first, 1.0, 10.0, 9.0)]
    assert rows(weather.station_monthly_extremes(checked)) == [
        ("S", first, 1.0, 10.0, 1), ("S", date(2020, 2, 1), None, 5.0, 1), ("S", last, None, 30.0, 1)]
    assert rows(weather.station_precipitation_totals(checked)) == [("S", first, 2.5, 2, 1)]
    # Three days before 5 January, 25 before 1 February, then 699 up to 2022.
    assert rows(weather.station_gap_days(checked)) == [("S", first, last, 5, 727, 699)]
    # Means of 7.5 in 2020 and 30 in 2022.
    assert rows(weather.station_yearly_trend(checked)) == [("S", 2, 2020, 2022, pytest.approx(11.25))]


def test_one_warm_day_in_twelve_years(spark):
    made = [("S", date(2000 + k, 1, 1), "TMAX", 220.0 if k == 12 else 100.0) for k in range(1, 13)]
    readings = spark.createDataFrame(made, "station_id string, obs_date date, measure string, value float")
    # Eleven deviations of -1 and one of 11: a sample variance of 132 / 11.
    assert rows(weather.station_anomaly_days(readings)) == [
        ("S", date(2012, 1, 1), 22.0, pytest.approx(11), pytest.approx(math.sqrt(12)), pytest.approx(11 / math.sqrt(12)))]


def test_friends_by_age(spark):
    schema = "id bigint, name string, age int, num_friends int"
    made = spark.createDataFrame([(1, "a", 19, 5), (2, "b", 20, 10), (3, "c", 29, 20)], schema)
    assert rows(people.friends_by_age_band(made)) == [(10, 1, 5.0, 5, 5), (20, 2, 15.0, 10, 20)]
    line = spark.createDataFrame([(1, "a", 10, 1), (2, "b", 20, 3), (3, "c", 30, 5)], schema)
    assert rows(people.friends_age_regression(line)) == [(3, pytest.approx(0.2), pytest.approx(-1), pytest.approx(1))]


def test_equal_spend_takes_the_least_item(spark):
    made = [(7, 2, Decimal("4.00")), (7, 1, Decimal("3.00")), (7, 1, Decimal("1.00"))]
    bought = spark.createDataFrame(made, "customer_id bigint, item_id bigint, amount decimal(18,2)")
    assert rows(purchases.customer_item_concentration(bought)) == [(7, 2, Decimal("8.00"), 1, Decimal("4.00"), 0.5)]


def test_names_and_words(spark):
    names = spark.createDataFrame([("1", "B"), ("1", "A"), ("1", None), ("2", None)], "id string, name string")
    assert rows(graph.clean_names(names)) == [("1", "A"), ("2", None)]
    lines = spark.createDataFrame([("The cat sat. A cat!",), ("bird",), (None,)], "value string")
    assert rows(text.word_length_histogram(lines)) == [(3, 3, 2), (4, 1, 1)]
