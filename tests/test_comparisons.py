"""Sessions, cohorts, tastes, segments, rules and triangles on small rows
worked out by hand or by trying every case."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import pytest

from corvid.operators import graph as g
from corvid.plans import customers, purchases, viewers, weather

RATED = "user_id long, movie_id long, rating float, rated_at timestamp"
BOUGHT = "customer_id long, item_id string, amount decimal(18,2)"


def at(text):
    return dt.datetime.fromisoformat(text)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_a_pause_of_half_an_hour_starts_a_session(spark):
    df = spark.createDataFrame(
        [(1, 10, 4.0, at("2020-01-01 23:50:00")), (1, 10, 2.0, at("2020-01-02 00:19:59")),
         (1, 11, 3.0, at("2020-01-02 00:49:58")), (1, 12, 5.0, at("2020-01-02 01:19:58")),
         (2, 10, 1.0, at("2020-01-02 00:00:00"))], RATED)
    assert rows(viewers.user_rating_sessions(df), "user_id", "session_start") == [
        (1, at("2020-01-01 23:50:00"), at("2020-01-02 00:49:58"), 3, 2, 3.0),
        (1, at("2020-01-02 01:19:58"), at("2020-01-02 01:19:58"), 1, 1, 5.0),
        (2, at("2020-01-02 00:00:00"), at("2020-01-02 00:00:00"), 1, 1, 1.0)]


@pytest.mark.parametrize("most", [0, 40, 1000])
def test_sittings_of_busy_users_match_going_through_all_ratings(spark, most):
    """Whichever way users go; rows without user or time are in no sitting."""
    rng, start = random.Random(5), at("2020-01-01 00:00:00")
    rated = [(user, rng.choice([None, 1, 2, 3]), rng.choice([None, 1.0, 2.5]),
              start + dt.timedelta(minutes=rng.randrange(1200)))
             for user, n in ((1, 90), (2, 40), (3, 1)) for _ in range(n)]
    want = []
    for user in (1, 2, 3):
        sittings = []
        for row in sorted((r for r in rated if r[0] == user), key=lambda r: r[3]):
            if not sittings or row[3] - sittings[-1][-1][3] >= dt.timedelta(minutes=30):
                sittings.append([])
            sittings[-1].append(row)
        for sitting in sittings:
            stars = [r[2] for r in sitting if r[2] is not None]
            want.append((user, sitting[0][3], sitting[-1][3], len(sitting), len({r[1] for r in sitting} - {None}),
                         sum(stars) / len(stars) if stars else None))
    df = spark.createDataFrame([*rated, (None, 1, 1.0, start), (1, 1, 1.0, None)], RATED)
    got = rows(viewers.user_rating_sessions(df, most_in_order=most), "user_id", "session_start")
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])


def test_no_ratings_make_no_sittings(spark):
    assert viewers.user_rating_sessions(spark.createDataFrame([], RATED)).count() == 0


def test_retention_counts_each_user_once_a_month(spark):
    df = spark.createDataFrame(
        [(1, 1, 4.0, at("2019-12-31 23:59:59")), (1, 2, 4.0, at("2020-02-01 00:00:00")),
         (1, 3, 4.0, at("2020-02-09 00:00:00")), (2, 1, 4.0, at("2019-12-01 00:00:00")),
         (3, 1, 4.0, at("2020-02-01 00:00:00"))], RATED)
    december, february = dt.date(2019, 12, 1), dt.date(2020, 2, 1)
    assert rows(viewers.user_cohort_retention(df), "cohort", "months_since") == [
        (december, 0, 2, 2, 1.0), (december, 2, 2, 1, 0.5), (february, 0, 1, 1, 1.0)]


def test_genre_preference_is_against_all_ratings_of_the_user(spark):
    now = at("2020-01-01 00:00:00")
    df = spark.createDataFrame([(1, 1, 5.0, now), (1, 2, 3.0, now), (1, 3, 1.0, now), (2, 9, 4.0, now)], RATED)
    titles = spark.createDataFrame([(1, "A", "Drama|War|Drama|"), (2, "B", "War"), (3, "C", viewers.NO_GENRES),
                                    (4, "D", None)], "movie_id long, title string, genres string")
    assert rows(viewers.user_genre_profile(df, titles), "genre") == [
        (1, "Drama", 1, 5.0, 2.0), (1, "War", 2, 4.0, 1.0)]


def test_outliers_against_the_exact_median(spark):
    usual = [(1, str(i), Decimal(a)) for i, a in enumerate(("1.00", "2.00", "3.00", "-900.00", "250.01"))]
    df = spark.createDataFrame(usual + [(2, "x", Decimal("99999.00")), (3, "y", Decimal("-5.00"))], BOUGHT)
    assert rows(purchases.purchase_outliers(df), "customer_id") == [
        (1, "4", Decimal("250.01"), 2.5, pytest.approx(100.004))]


def test_daily_table_takes_the_extreme_of_repeated_readings(spark):
    day = dt.date(2020, 1, 1)
    df = spark.createDataFrame([("S", day, "TMIN", -10.0), ("S", day, "TMIN", 5.0), ("S", day, "TMAX", 7.0),
                                ("S", day, "TMAX", 93.0), ("T", day, "SNOW", 12.0)],
                               "station_id string, obs_date date, measure string, value float")
    assert rows(weather.station_daily_table(df), "station_id") == [
        ("S", day, 9.3, -1.0, None, None, None, None), ("T", day, None, None, None, None, 12.0, None)]


def test_segments_are_numbered_by_spend(spark):
    made = [(100 * s + c, str(i), Decimal(spend)) for s, (n, spend) in enumerate(
        ((1, "5.00"), (40, "900.00"), (1, "700.00"), (40, "0.50"))) for c in range(10) for i in range(n)]
    got = customers.customer_segments(spark.createDataFrame(made, BOUGHT)).collect()
    assert {(r.customer_id // 100, r.segment) for r in got} == {(1, 1), (2, 2), (3, 3), (0, 4)}
    assert {r.n_purchases for r in got} == {1, 40}


def test_segments_and_rules_of_few_customers(spark):
    empty = spark.createDataFrame([], BOUGHT)
    assert customers.customer_segments(empty).count() == 0
    assert customers.item_association_rules(empty).count() == 0
    one = spark.createDataFrame([(1, "a", Decimal("1.00"))], BOUGHT)
    assert [r.segment for r in customers.customer_segments(one).collect()] == [1]
    assert customers.item_association_rules(one).count() == 0


def test_rules_equal_trying_every_set(spark):
    rng = random.Random(5)
    baskets = {c: {i for i in "abcdef" if rng.random() < 0.45} | {f"own-{c}"} for c in range(60)}
    df = spark.createDataFrame([(c, i, Decimal(1)) for c, items in baskets.items() for i in items], BOUGHT)

    def count(items):
        return sum(set(items) <= b for b in baskets.values())

    want = {}
    for size in range(2, 7):
        for items in combinations("abcdef", size):
            n = count(items)
            for last in items:
                given = tuple(i for i in items if i != last)
                if n / 60 >= 0.05 and n / count(given) >= 0.5:
                    want[given, last] = (n, n / 60, n / count(given), n / count(given) / (count(last) / 60))
    got = {(tuple(r[0]), r[1]): tuple(r[2:]) for r in customers.item_association_rules(df).collect()}
    assert got.keys() == want.keys() and len(want) > 20
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_triangles_equal_trying_every_triple(spark):
    rng = random.Random(3)
    nodes = [str(i) for i in range(14)]
    links = {p for p in combinations(sorted(nodes), 2) if "7" in p or rng.random() < 0.3}
    found = [t for t in combinations(sorted(nodes), 3) if all(p in links for p in combinations(t, 2))]
    got = g.triangle_counts(spark.createDataFrame(sorted(links), "a string, b string")).collect()
    assert {r.id: r.triangles for r in got} == {n: sum(n in t for t in found) for n in nodes}
    hub = next(r for r in got if r.id == "7")
    assert hub.degree == 13 and hub.clustering == pytest.approx(hub.triangles / 78)
    pair = g.triangle_counts(spark.createDataFrame([("a", "b")], "a string, b string"))
    assert rows(pair, "id") == [("a", 1, 0, None), ("b", 1, 0, None)]
