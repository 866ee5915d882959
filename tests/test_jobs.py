"""The file jobs read exports of the tables and write what the analyses
compute over the tables themselves."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from corvid import catalog
from corvid.jobs import batch
from corvid.plans import ratings
from corvid.sources.files import read_csv
from corvid.sources.snapshots import read_snapshot
from corvid.sources.tables import load_table
from exports import export_csv, export_lines, export_table


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def exported(spark, data_root, tmp_path_factory, request):
    tables = os.path.join(data_root, request.param)
    root = str(tmp_path_factory.mktemp("exports"))
    paths = {
        "ratings_csv": export_table(spark, tables, "movie_ratings", root, header=True),
        "movies_csv": export_table(spark, tables, "movie_titles", root, header=True),
        "people_csv": export_table(spark, tables, "friend_profiles", root, header=False),
        "people_quoted_csv": export_table(spark, tables, "friend_profiles", root, header=False,
                                          positional=False),
        "people_header_csv": export_csv(load_table(spark, tables, "friend_profiles"),
                                        os.path.join(root, "people_h"), header=True),
        "purchases_csv": export_table(spark, tables, "purchase_records", root, header=False),
        "purchases_quoted_csv": export_table(spark, tables, "purchase_records", root, header=False,
                                             positional=False),
        "weather_csv": export_table(spark, tables, "station_readings", root, header=False),
        "weather_quoted_csv": export_table(spark, tables, "station_readings", root, header=False,
                                           positional=False),
        "graph": export_lines(spark, tables, "graph_lines", root),
        "book": export_lines(spark, tables, "book_lines", root),
    }
    names = load_table(spark, tables, "graph_names").where(F.col("name").isNotNull())
    paths["names"] = os.path.join(root, "names")
    (names.coalesce(1).write.mode("overwrite").option("sep", " ").option("quoteAll", True)
     .csv(paths["names"]))
    paths["tables"] = tables
    paths["root"] = root
    return paths


def single_csv(path):
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    return files[0]


def test_movie_stats_job_writes_one_file_and_refuses_existing(spark, exported, tmp_out):
    out = os.path.join(tmp_out, "stats")
    batch.movie_stats_job(spark, exported["ratings_csv"], exported["movies_csv"], out)
    single_csv(out)
    got = read_csv(spark, out, "movie_id string, title string, release_year string, "
                   "avg_rating double, ratings_count long, distinct_viewers long", header=True)
    want = catalog.movie_stats(spark, exported["tables"])
    assert got.count() == want.count()
    assert bag(got.select("movie_id", "ratings_count")) == bag(want.select("movie_id", "ratings_count"))
    with pytest.raises(Exception):
        batch.movie_stats_job(spark, exported["ratings_csv"], exported["movies_csv"], out)


def test_strict_job_fails_before_writing(spark, exported, tmp_out):
    out = os.path.join(tmp_out, "strict")
    with pytest.raises(ValueError, match="no title for movie_id"):
        batch.movie_ratings_titled_job(spark, exported["ratings_csv"], exported["movies_csv"], out,
                                       strict=True)
    assert not os.path.exists(out)
    batch.movie_ratings_titled_job(spark, exported["ratings_csv"], exported["movies_csv"], out)
    assert bag(read_csv(spark, out, "movie_id string, ratings_count long", header=True)) == \
        bag(catalog.movie_ratings_titled(spark, exported["tables"]).select("movie_id", "ratings_count"))


def test_histogram_job_skips_header(spark, exported, tmp_out):
    out = os.path.join(tmp_out, "hist")
    batch.rating_histogram_job(spark, exported["ratings_csv"], out)
    got = read_csv(spark, out, "rating float, count long", header=True)
    assert bag(got) == bag(catalog.rating_histogram(spark, exported["tables"]))


def test_people_reports(spark, exported, tmp_out):
    out = os.path.join(tmp_out, "avg")
    batch.avg_friends_by_age_job(spark, exported["people_csv"], out)
    data = open(single_csv(out), "rb").read()
    assert data.startswith(b"age,avg_num_friends\r\n")
    got = read_csv(spark, out, "age int, avg double", header=True)
    assert got.count() == catalog.avg_friends_by_age(spark, exported["tables"]).count()
    rounded = os.path.join(tmp_out, "rounded")
    batch.avg_friends_by_age_rounded_job(spark, exported["people_header_csv"], rounded)
    batch.avg_friends_by_age_rounded_job(spark, exported["people_header_csv"], rounded)
    assert len(glob.glob(os.path.join(rounded, "part-*.csv"))) == 2
    teens = os.path.join(tmp_out, "teens")
    batch.teen_people_job(spark, exported["people_quoted_csv"], teens)
    assert open(single_csv(teens), "rb").read().startswith(b"id,name,age,numFriends\r\n")
    back = read_csv(spark, teens, "id long, name string, age int, num_friends int", header=True,
                    line_sep="\r\n")
    assert [tuple(r) for r in back.collect()] == \
        [tuple(r) for r in catalog.teen_people(spark, exported["tables"]).collect()]


def test_spend_and_weather_reports(spark, exported, tmp_out):
    out = os.path.join(tmp_out, "spend")
    batch.customer_spend_job(spark, exported["purchases_csv"], out)
    got = read_csv(spark, out, "customer_id string, total double", header=True, line_sep="\r\n")
    want = catalog.customer_spend(spark, exported["tables"])
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    ext = os.path.join(tmp_out, "ext")
    batch.station_extremes_job(spark, exported["weather_csv"], ext)
    got = read_csv(spark, ext, "station_id string, max_measure string, max_c double, "
                   "min_measure string, min_c double", header=True)
    assert bag(got) == bag(catalog.station_extremes(spark, exported["tables"]))
    mins = os.path.join(tmp_out, "mins")
    batch.station_min_temp_job(spark, exported["weather_quoted_csv"], mins)
    assert bag(read_csv(spark, mins, "s string, v float, m string", header=True)) == \
        bag(catalog.station_min_temp(spark, exported["tables"]))


def test_ingest_jobs_split_rows_and_replace(spark, exported, tmp_out):
    root = os.path.join(tmp_out, "ingest")
    for _ in range(2):
        batch.ratings_ingest_job(spark, exported["ratings_csv"], root)
    valid = spark.read.parquet(f"{root}/ratings")
    rejected = spark.read.parquet(f"{root}/quarantine")
    raw = load_table(spark, exported["tables"], "movie_ratings")
    typed, _ = ratings.validate_ratings(raw)
    assert typed.count() + rejected.count() == raw.count()
    assert bag(valid) == bag(catalog.ratings_ingest_validate(spark, exported["tables"]))
    summary = spark.read.parquet(f"{root}/rejection_summary")
    assert sum(r["n_rows"] for r in summary.collect()) == raw.count()


def test_graph_jobs(spark, exported, tmp_out):
    out = os.path.join(tmp_out, "most")
    batch.most_connected_node_job(spark, exported["graph"], exported["names"], out)
    got = read_csv(spark, out, "id string, name string, connections long", header=True).collect()
    want = catalog.most_connected_node(spark, exported["tables"]).collect()
    assert tuple(got[0]) == tuple(want[0])
    said = os.path.join(tmp_out, "said")
    batch.most_connected_message_job(spark, exported["graph"], exported["names"], said)
    assert bag(spark.read.text(said)) == bag(catalog.most_connected_message(spark, exported["tables"]))
    least = os.path.join(tmp_out, "least")
    batch.least_connected_nodes_job(spark, exported["graph"], exported["names"], least)
    assert bag(read_csv(spark, least, "id string, name string, connections long", header=True)) == \
        bag(catalog.least_connected_nodes(spark, exported["tables"]))
    degrees = os.path.join(tmp_out, "degrees")
    batch.node_degrees_job(spark, exported["graph"], degrees)
    assert bag(read_csv(spark, degrees, "id string, connections long", header=True)) == \
        bag(catalog.node_degrees(spark, exported["tables"]))
    edges = os.path.join(tmp_out, "edges")
    batch.graph_edge_list_job(spark, exported["graph"], edges)
    assert bag(spark.read.parquet(edges)) == bag(catalog.graph_edge_list(spark, exported["tables"]))


def test_word_count_job(spark, exported, tmp_out):
    out = os.path.join(tmp_out, "wc")
    batch.word_count_job(spark, exported["book"], out)
    got = read_csv(spark, out, "word string, count long", header=True)
    assert [tuple(r) for r in got.collect()] == \
        [tuple(r) for r in catalog.word_count(spark, exported["tables"]).collect()]


def test_token_total_job(spark, exported, tmp_out):
    out = os.path.join(tmp_out, "tokens")
    batch.token_total_job(spark, exported["book"], out)
    assert bag(read_csv(spark, out, "n long", header=True)) == bag(catalog.token_total(spark, exported["tables"]))


def test_titles_table_is_keyed(spark, exported, tmp_out):
    out = os.path.join(tmp_out, "titles")
    batch.movie_titles_clean_job(spark, exported["movies_csv"], out)
    got = spark.read.parquet(out)
    assert bag(got) == bag(catalog.movie_titles_clean(spark, exported["tables"]))
    assert got.count() == got.select("movie_id").distinct().count()


def _valid(spark, tables):
    return catalog.ratings_ingest_validate(spark, tables)


@pytest.mark.parametrize("slices,order", [(1, None), (3, None), (4, [2, 0, 3, 1])])
def test_merges_match_one_batch(spark, exported, tmp_out, slices, order):
    valid = _valid(spark, exported["tables"])
    pieces = valid.randomSplit([1.0] * slices, seed=7)
    order = order or list(range(slices))
    root = os.path.join(tmp_out, f"merge-{slices}")
    for batch_id, i in enumerate(order):
        batch.merge_latest_ratings(spark, pieces[i], f"{root}/latest", batch_id)
        batch.merge_movie_stats(spark, pieces[i], f"{root}/stats", batch_id)
    # Replaying the last batch and re-applying an earlier one change nothing.
    last = len(order) - 1
    batch.merge_latest_ratings(spark, pieces[order[-1]], f"{root}/latest", last)
    batch.merge_movie_stats(spark, pieces[order[0]], f"{root}/stats", last + 1)
    batch.merge_latest_ratings(spark, pieces[order[0]], f"{root}/latest", last + 1)
    current = read_snapshot(spark, f"{root}/latest/current")
    assert bag(current) == bag(ratings.latest_ratings(valid))
    summary = read_snapshot(spark, f"{root}/stats/summary")
    want = ratings.movie_stats_summary(valid)
    assert bag(summary.select("movie_id", "ratings_count", "distinct_viewers", "last_rated_at")) == \
        bag(want.select("movie_id", "ratings_count", "distinct_viewers", "last_rated_at"))


def test_merges_with_a_late_batch_number(spark, tmp_out):
    """Batches numbered 0, 2, 1 leave the table that one batch leaves."""
    schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
    rows = spark.sql("SELECT id % 5 AS user_id, id % 7 AS movie_id, CAST(id % 10 + 1 AS DOUBLE) / 2 AS rating,"
                     " timestamp_seconds(id) AS rated_at FROM range(60)")
    rows = spark.createDataFrame(rows.collect(), schema)
    for k in (0, 2, 1):
        part = rows.where(F.second("rated_at") % 3 == k)
        batch.merge_latest_ratings(spark, part, f"{tmp_out}/late", k)
        batch.merge_movie_stats(spark, part, f"{tmp_out}/late", k)
    assert bag(read_snapshot(spark, f"{tmp_out}/late/current")) == bag(ratings.latest_ratings(rows))
    assert bag(read_snapshot(spark, f"{tmp_out}/late/summary")) == bag(ratings.movie_stats_summary(rows))


def test_a_small_batch_touches_its_parts_only(spark, tmp_out):
    schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
    rows = spark.sql("SELECT id AS user_id, id % 9 AS movie_id, 4.0D AS rating, timestamp_seconds(id) AS rated_at"
                     " FROM range(200)")
    one = spark.createDataFrame([(7, 7, 1.0, datetime(2021, 5, 1))], schema)
    root = f"{tmp_out}/parts"
    batch.merge_latest_ratings(spark, rows, root, 0, key_parts=5)
    # The number of parts stays what it was when the table was made.
    batch.merge_latest_ratings(spark, one, root, 1, key_parts=3)
    for folder, written in (("current/v=*", [1, 5]), ("versions/batch=*", [1, 5])):
        assert sorted(len(glob.glob(f"{path}/key_part=*")) for path in glob.glob(f"{root}/{folder}")) == written
    both = rows.unionByName(one)
    assert bag(read_snapshot(spark, f"{root}/current")) == bag(ratings.latest_ratings(both))


def test_merge_jobs_read_exports(spark, tmp_out):
    rows = [("1", "7", "4.0", "1577836800"), ("1", "7", "2.0", "1609459200"),
            ("2", "7", "5.0", "1577836800"), ("2", "8", "99", "1577836800")]
    for k in (1, 0):
        export = f"{tmp_out}/export-{k}"
        spark.createDataFrame(rows[k::2], "userId string, movieId string, rating string, timestamp string").coalesce(
            1).write.option("header", "true").csv(export)
        batch.merge_latest_ratings_job(spark, export, f"{tmp_out}/latest", str(k))
        batch.merge_movie_stats_job(spark, export, f"{tmp_out}/stats", str(k))
    current = read_snapshot(spark, f"{tmp_out}/latest/current")
    assert {(r["user_id"], r["movie_id"], r["rating"]) for r in current.collect()} == {(1, 7, 2.0), (2, 7, 5.0)}
    summary = read_snapshot(spark, f"{tmp_out}/stats/summary").collect()
    assert [(r["movie_id"], r["ratings_count"]) for r in summary] == [(7, 3)]


def test_people_purchases_weather_ingest_jobs(spark, exported, tmp_out):
    from corvid.plans import people, purchases, weather
    tables = exported["tables"]
    checks = [
        ("people", batch.people_ingest_job, exported["people_quoted_csv"], "friend_profiles",
         people.validate_people, catalog.people_ingest_validate),
        ("purchases", batch.purchases_ingest_job, exported["purchases_quoted_csv"], "purchase_records",
         purchases.validate_purchases, catalog.purchases_ingest_validate),
        ("observations", batch.weather_ingest_job, exported["weather_quoted_csv"], "station_readings",
         weather.validate_weather, catalog.weather_ingest_validate),
    ]
    for folder, job, source, table, validate, query in checks:
        root = os.path.join(tmp_out, folder)
        for _ in range(2):
            job(spark, source, root)
        typed = spark.read.parquet(f"{root}/{folder}")
        quarantine = spark.read.parquet(f"{root}/quarantine")
        assert bag(typed) == bag(query(spark, tables))
        raw = load_table(spark, tables, table)
        valid, _ = validate(raw)
        assert valid.count() + quarantine.count() == raw.count()
        assert quarantine.where("reason IS NULL").count() == 0
