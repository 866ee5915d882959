"""The batch jobs.  Every job takes a session and input/output locations
(any Hadoop URI) and returns nothing; results are written by Spark tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import graph as graph_ops
from corvid.operators.spreading import spread
from corvid.plans import graph, movies, people, purchases, ratings, text, weather
from corvid.sources.files import parse_fields, read_csv, read_lines
from corvid.sources.sinks import write_csv, write_report, write_table
from corvid.sources.snapshots import KEY_PARTS, append_new_rows, append_unseen, merge_snapshot
from corvid.sources.staging import stage

# Layouts of the exports the jobs read.
RATINGS_SCHEMA = "user_id STRING, movie_id STRING, rating FLOAT, rated_at STRING"
TITLES_SCHEMA = "movie_id BIGINT, title STRING"
MOVIE_LIST_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
PEOPLE_FIELDS = [("id", "bigint"), ("name", "string"), ("age", "int"), ("num_friends", "int")]
PURCHASE_FIELDS = [("customer_id", "string"), ("item_id", "string"), ("amount", "double")]
WEATHER_FIELDS = [("station_id", "string"), ("obs_date", "int"), ("measure", "string"),
                  ("value", "float")]
WEATHER_SCHEMA = "station_id STRING, obs_date INT, measure STRING, value FLOAT"
WEATHER_FULL_SCHEMA = ("station_id STRING, obs_date INT, measure STRING, value FLOAT, "
                       "m_flag STRING, q_flag STRING, s_flag STRING, obs_time STRING")
NAMES_SCHEMA = "id STRING, name STRING"
PURCHASES_SCHEMA = "customer_id STRING, item_id STRING, amount DOUBLE"
PEOPLE_SCHEMA = "id BIGINT, name STRING, age INT, num_friends INT"


def _ratings(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, RATINGS_SCHEMA, header=True)


def _titles(spark: SparkSession, path: str) -> DataFrame:
    # Narrower than the file: the genres field is not read.
    return read_csv(spark, path, TITLES_SCHEMA, header=True)


# --- movie ratings ---------------------------------------------------------------

def movie_stats_job(spark: SparkSession, ratings_csv: str, movies_csv: str, out_dir: str) -> None:
    """Per-movie statistics with split titles as one CSV file with a header;
    refuses an existing output folder."""
    result = movies.movie_stats(_ratings(spark, ratings_csv), _titles(spark, movies_csv))
    write_csv(result, out_dir, mode="errorifexists", single_file=True,
              order_by=[F.col("movie_id"), F.col("title")])


def popular_movies_job(spark: SparkSession, ratings_csv: str, out_dir: str) -> None:
    """Most rated movies through a SQL view, as CSV replacing earlier output."""
    result = movies.popular_movies(spark, _ratings(spark, ratings_csv))
    write_csv(result, out_dir, mode="overwrite")


def movie_ratings_titled_job(spark: SparkSession, ratings_csv: str, movies_csv: str, out_dir: str,
                             *, strict: bool = False) -> None:
    """Titled rating report as one CSV file.  With ``strict`` the job first
    checks every rated id has a title row and fails, writing nothing, when
    one does not."""
    r, t = _ratings(spark, ratings_csv), _titles(spark, movies_csv)
    if strict:
        missing = movies.unmatched_movie_ids(r, t).limit(5).collect()
        if missing:
            ids = ", ".join(repr(row["movie_id"]) for row in missing)
            raise ValueError(f"no title for movie_id {ids}")
    result = movies.movie_ratings_titled(r, t, strict=strict)
    write_csv(result, out_dir, mode="errorifexists", single_file=True, order_by=[F.col("movie_id")])


def rating_histogram_job(spark: SparkSession, ratings_lines: str, out_dir: str) -> None:
    """Rows per rating, reading the export as text with the rating as third
    field; a header line is skipped."""
    lines = read_lines(spark, ratings_lines)
    lines = lines.where(F.split(F.col("value"), ",", 4)[2] != "rating")
    parsed = parse_fields(lines, [("user_id", "string"), ("movie_id", "string"),
                                  ("rating", "float")])
    write_csv(movies.rating_histogram(parsed), out_dir, single_file=True,
              order_by=[F.col("rating").asc_nulls_first()])


def movie_titles_clean_job(spark: SparkSession, movies_csv: str, out_dir: str) -> None:
    """One title row per movie id, written as a Parquet table range-partitioned
    and sorted by movie id, so a reader of one id touches one file range."""
    result = ratings.movie_titles_clean(read_csv(spark, movies_csv, MOVIE_LIST_SCHEMA, header=True))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_table(result.repartitionByRange(parts, "movie_id").sortWithinPartitions("movie_id"),
                out_dir)


def ratings_ingest_job(spark: SparkSession, ratings_csv: str, out_root: str) -> None:
    """Typed ratings to ``out_root/ratings`` and rejected rows with a reason to
    ``out_root/quarantine``, with the rejection summary beside them; a rerun
    replaces all three."""
    raw = _ratings(spark, ratings_csv)
    valid, rejected = ratings.validate_ratings(raw)
    write_table(valid.distinct(), f"{out_root}/ratings", mode="overwrite")
    write_table(rejected, f"{out_root}/quarantine", mode="overwrite")
    write_table(ratings.ratings_rejection_summary(raw), f"{out_root}/rejection_summary",
                mode="overwrite")


# --- keyed tables merged batch by batch -------------------------------------------------

LATEST_KEYS = ["user_id", "movie_id"]


def merge_latest_ratings(spark: SparkSession, valid_batch: DataFrame, table_root: str,
                         batch_id: int, key_parts: int = KEY_PARTS) -> None:
    """Upsert one batch of checked ratings into the current rating per
    (user, movie) at ``table_root/current``, keeping every distinct valid row
    as append-only history at ``table_root/versions``.

    Newer rows replace the current one, older rows leave it unchanged, and a
    batch applied twice changes nothing (its rows are already in the
    history).  The history grows by the batch's new rows only, and these alone
    are merged into the current ratings, so batches may come in
    any order and a batch cut short is simply run again.  New tables are split
    into ``key_parts`` by key."""
    batch = stage(valid_batch, "batch")
    new = append_unseen(batch, f"{table_root}/versions", LATEST_KEYS, batch_id, key_parts)
    versions = new.withColumns({"rating": F.col("rating").cast("float"), "n_versions": F.lit(1).cast("bigint")})
    merge_snapshot(spark, f"{table_root}/current", versions, LATEST_KEYS, batch_id, key_parts, ratings.latest_of_versions)


def merge_movie_stats(spark: SparkSession, valid_batch: DataFrame, table_root: str,
                      batch_id: int, key_parts: int = KEY_PARTS) -> None:
    """Merge one batch of checked ratings into the per-movie summary at
    ``table_root/summary``, keeping the distinct valid rows as append-only
    history at ``table_root/rows``.  Only movies the batch touches are
    recomputed, from their stored rows; a replayed batch adds nothing new."""
    batch = stage(spread(valid_batch, valid_batch.count(), *valid_batch.columns).distinct(), "batch")
    rows = append_new_rows(batch, f"{table_root}/rows", ["movie_id"], batch_id, key_parts)
    stored = (spark.read.schema(batch.schema).option("recursiveFileLookup", "true")
              .parquet(f"{table_root}/rows").count())
    merge_snapshot(spark, f"{table_root}/summary", ratings.movie_stats_summary(rows, stored), ["movie_id"], batch_id,
                   key_parts)


def merge_latest_ratings_job(spark: SparkSession, ratings_csv: str, table_root: str, batch_id: str) -> None:
    """Merge one ratings export, numbered ``batch_id``, into the current rating
    per user and movie; rows that fail a check are left out."""
    valid, _ = ratings.validate_ratings(_ratings(spark, ratings_csv))
    merge_latest_ratings(spark, valid, table_root, int(batch_id))


def merge_movie_stats_job(spark: SparkSession, ratings_csv: str, table_root: str, batch_id: str) -> None:
    """Merge one ratings export, numbered ``batch_id``, into the per-movie
    summary; rows that fail a check are left out."""
    valid, _ = ratings.validate_ratings(_ratings(spark, ratings_csv))
    merge_movie_stats(spark, valid, table_root, int(batch_id))


# --- people and purchases ----------------------------------------------------------

def avg_friends_by_age_job(spark: SparkSession, people_lines: str, out_dir: str) -> None:
    """Mean friends per age from the headerless people file read by position,
    as a CRLF CSV report."""
    people_df = parse_fields(read_lines(spark, people_lines), PEOPLE_FIELDS)
    write_report(people.avg_friends_by_age(people_df), out_dir, ["age", "avg_num_friends"])


def avg_friends_by_age_rounded_job(spark: SparkSession, people_csv: str, out_dir: str) -> None:
    """Rounded mean friends per age from the people file with a header and
    inferred types, appended as one CSV file (a rerun adds a second copy)."""
    people_df = read_csv(spark, people_csv, header=True, infer_schema=True)
    people_df = people_df.toDF("id", "name", "age", "num_friends")
    write_csv(people.avg_friends_by_age_rounded(people_df), out_dir, mode="append",
              single_file=True, order_by=[F.col("age").asc_nulls_first()])


def teen_people_job(spark: SparkSession, people_csv: str, out_dir: str, lo: int = 13,
                    hi: int = 19) -> None:
    """People aged lo..hi through SQL over a view, as a CRLF CSV report."""
    people_df = read_csv(spark, people_csv, PEOPLE_SCHEMA)
    result = people.people_in_age_range(spark, people_df, lo, hi)
    write_report(result, out_dir, ["id", "name", "age", "numFriends"],
                 order_by=[F.col("age"), F.col("id")])


def people_ingest_job(spark: SparkSession, people_csv: str, out_root: str) -> None:
    """Typed people to ``out_root/people``, rejects to ``out_root/quarantine``;
    a rerun replaces both (the only folders it overwrites)."""
    valid, rejected = people.validate_people(read_csv(spark, people_csv, PEOPLE_SCHEMA))
    write_table(valid.dropDuplicates(["id"]), f"{out_root}/people", mode="overwrite")
    write_table(rejected, f"{out_root}/quarantine", mode="overwrite")


def customer_spend_job(spark: SparkSession, purchase_lines: str, out_dir: str) -> None:
    """Spend per customer from the headerless purchases read by position, as
    a CRLF CSV report, largest first."""
    rows = parse_fields(read_lines(spark, purchase_lines), PURCHASE_FIELDS)
    write_report(purchases.customer_spend(rows), out_dir, ["ID", "total_sale"],
                 order_by=[F.desc_nulls_last("total_sale"), F.asc_nulls_first("customer_id")])


def purchases_ingest_job(spark: SparkSession, purchases_csv: str, out_root: str) -> None:
    """Typed purchases to ``out_root/purchases``, rejects to
    ``out_root/quarantine``; a rerun replaces both."""
    valid, rejected = purchases.validate_purchases(read_csv(spark, purchases_csv, PURCHASES_SCHEMA))
    write_table(valid.distinct(), f"{out_root}/purchases", mode="overwrite")
    write_table(rejected, f"{out_root}/quarantine", mode="overwrite")


# --- weather ---------------------------------------------------------------------

def station_extremes_job(spark: SparkSession, weather_lines: str, out_dir: str) -> None:
    """Per-station extremes from headerless lines read by position (trailing
    fields ignored), as a CSV report ordered by station."""
    rows = parse_fields(read_lines(spark, weather_lines), WEATHER_FIELDS)
    write_report(weather.station_extremes(rows), out_dir, order_by=[F.col("station_id")])


def station_measure_extremes_job(spark: SparkSession, weather_lines: str, out_dir: str) -> None:
    """Least TMIN / greatest TMAX per station from text lines by position."""
    rows = parse_fields(read_lines(spark, weather_lines), WEATHER_FIELDS)
    write_csv(weather.station_measure_extremes(rows), out_dir)


def station_min_temp_job(spark: SparkSession, weather_csv: str, out_dir: str) -> None:
    """Least TMIN per station from the export under a fixed four-column
    schema (later fields are ignored)."""
    rows = read_csv(spark, weather_csv, WEATHER_SCHEMA)
    write_csv(weather.station_min_temp(rows), out_dir)


def weather_ingest_job(spark: SparkSession, weather_csv: str, out_root: str) -> None:
    """Checked observations to ``out_root/observations``, rejects to
    ``out_root/quarantine``; a rerun replaces both."""
    valid, rejected = weather.validate_weather(read_csv(spark, weather_csv, WEATHER_FULL_SCHEMA))
    write_table(valid.distinct(), f"{out_root}/observations", mode="overwrite")
    write_table(rejected, f"{out_root}/quarantine", mode="overwrite")


# --- graph and text --------------------------------------------------------------

def node_degrees_job(spark: SparkSession, graph_lines: str, out_dir: str) -> None:
    """Degrees from the graph file read as text lines."""
    write_csv(graph_ops.line_degrees(read_lines(spark, graph_lines)), out_dir)


def most_connected_node_job(spark: SparkSession, graph_lines: str, names_file: str,
                            out_dir: str) -> None:
    """The most connected node with its name; the names file is read as
    space-separated fields with quotes honoured."""
    names = read_csv(spark, names_file, NAMES_SCHEMA, sep=" ")
    most = graph.most_connected_node(graph_ops.line_degrees(read_lines(spark, graph_lines)), names)
    write_csv(most, out_dir, single_file=True)


def most_connected_message_job(spark: SparkSession, graph_lines: str, names_file: str,
                               out_dir: str) -> None:
    """The announcement line of the most connected node, as a text file."""
    names = read_csv(spark, names_file, NAMES_SCHEMA, sep=" ")
    most = graph.most_connected_node(graph_ops.line_degrees(read_lines(spark, graph_lines)), names)
    graph.most_connected_message(most).coalesce(1).write.text(out_dir)


def least_connected_nodes_job(spark: SparkSession, graph_lines: str, names_file: str,
                              out_dir: str) -> None:
    """All nodes at the lowest degree with their names, by name descending."""
    names = read_csv(spark, names_file, NAMES_SCHEMA, sep=" ")
    least = graph.least_connected_nodes(graph_ops.line_degrees(read_lines(spark, graph_lines)), names)
    write_csv(least, out_dir)


def graph_edge_list_job(spark: SparkSession, graph_lines: str, out_dir: str) -> None:
    """The directed edge list, written as a Parquet table."""
    write_table(graph_ops.edge_list(read_lines(spark, graph_lines)), out_dir)


def word_count_job(spark: SparkSession, book: str, out_dir: str) -> None:
    """ASCII word frequencies of a text file as one CSV file with a header."""
    write_csv(text.word_count(read_lines(spark, book)), out_dir, mode="errorifexists",
              single_file=True, order_by=[F.desc("count"), F.asc("word")])


def word_count_unicode_job(spark: SparkSession, book: str, out_dir: str) -> None:
    """Unicode token frequencies of a text file."""
    write_csv(text.word_count_unicode(read_lines(spark, book)), out_dir)


def token_total_job(spark: SparkSession, book: str, out_dir: str) -> None:
    """Number of Unicode tokens of a text file, empty ones included."""
    write_csv(text.token_total(read_lines(spark, book)), out_dir, single_file=True)
