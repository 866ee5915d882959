"""Streaming forms of the batch analyses.  Each function turns an input
stream into the stream a runner executes; the running results equal the
batch analyses once all input has been read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.numeric import exact_sum, tenths_to_units
from corvid.plans.ratings import rejection_reason, validate_ratings
from corvid.plans.text import ascii_words
from corvid.plans.weather import TEMPERATURE_MEASURES

# How far behind the latest event time a rating may arrive and still count.
RATING_LATENESS = "31 days"


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Running rows per rating value (keys: rating)."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Running rows and mean rating per movie id text (keys: movie_id)."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"),
                                           F.avg("rating").alias("avg_rating"))


def word_count(lines: DataFrame) -> DataFrame:
    """Running ASCII word frequencies (keys: word)."""
    return ascii_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def station_measure_extremes(readings: DataFrame) -> DataFrame:
    """Running least TMIN / greatest TMAX per station (keys: station_id,
    measure)."""
    c = tenths_to_units(F.col("value"))
    return (readings.where(F.col("measure").isin(*TEMPERATURE_MEASURES))
            .groupBy("station_id", "measure")
            .agg(F.when(F.col("measure") == "TMIN", F.min(c)).otherwise(F.max(c)).alias("value_c")))


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Running exact total per customer id text (keys: customer_id)."""
    return purchases.groupBy("customer_id").agg(exact_sum(F.col("amount")).alias("total_sale"))


def hourly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Valid ratings per UTC hour of event time, late rows accepted up to
    ``RATING_LATENESS`` behind the latest event seen; windows older than
    that are final and their state is dropped (keys: window_start)."""
    valid, _ = validate_ratings(ratings)
    return (valid.withWatermark("rated_at", RATING_LATENESS)
            .groupBy(F.window("rated_at", "1 hour"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total"))
            .select(F.col("window.start").alias("window_start"), "n_ratings",
                    (F.col("total") / F.col("n_ratings")).alias("avg_rating")))


def open_hourly_counts(state: DataFrame) -> DataFrame:
    """The hours of ``hourly_rating_counts`` that its state still holds."""
    return state.select(F.col("key.window.start").alias("window_start"),
                        F.col("value.count").alias("n_ratings"),
                        (F.col("value.sum") / F.col("value.count")).alias("avg_rating"))


def first_arrivals(ratings: DataFrame) -> DataFrame:
    """Each distinct raw row once, at its first arrival; nulls equal nulls."""
    return ratings.dropDuplicates(["user_id", "movie_id", "rating", "rated_at"])


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings, typed, each distinct row once however repeats spread
    over micro-batches."""
    valid, _ = validate_ratings(ratings)
    return valid.dropDuplicates(["user_id", "movie_id", "rating", "rated_at"])


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Rows failing validation, unchanged, with the first failed check."""
    return (ratings.withColumn("reason", rejection_reason(ratings))
            .where(F.col("reason").isNotNull()))


# Once all input has been read, each stream's result equals a batch answer,
# stated here over the raw tables.
STREAM_RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS count FROM movie_ratings GROUP BY rating"

STREAM_MOVIE_STATS_SQL = """
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
FROM movie_ratings GROUP BY movie_id
"""

STREAM_WORD_COUNT_SQL = r"""
WITH t AS (SELECT lower(unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines)
SELECT word, count(*) AS count FROM t
WHERE word <> '' AND word NOT IN ('a', 'an', 'the', 'it', 'in', 'of', 'i', 'by')
GROUP BY word
"""

STREAM_STATION_EXTREMES_SQL = """
SELECT station_id, measure,
       CASE WHEN measure = 'TMIN' THEN min(CAST(value AS DOUBLE) / 10)
            ELSE max(CAST(value AS DOUBLE) / 10) END AS value_c
FROM station_readings WHERE measure IN ('TMIN', 'TMAX') GROUP BY station_id, measure
"""

STREAM_CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_sale
FROM purchase_records GROUP BY customer_id
"""

STREAM_HOURLY_RATING_COUNTS_SQL = """
SELECT date_trunc('hour', make_timestamp(CAST(rated_at AS BIGINT) * 1000000)) AS window_start,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM movie_ratings
WHERE regexp_full_match(trim(user_id), '[0-9]{1,18}') AND regexp_full_match(movie_id, '[0-9]{1,18}')
  AND rating BETWEEN 0.5 AND 5.0 AND CAST(rating AS DOUBLE) * 2 = floor(CAST(rating AS DOUBLE) * 2)
  AND regexp_full_match(rated_at, '[0-9]{1,10}')
GROUP BY 1
"""

STREAM_RATINGS_DEDUPE_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings"

STREAM_RATINGS_INGEST_SQL = """
SELECT DISTINCT CAST(trim(user_id) AS BIGINT) AS user_id, CAST(movie_id AS BIGINT) AS movie_id,
       rating, make_timestamp(CAST(rated_at AS BIGINT) * 1000000) AS rated_at
FROM movie_ratings
WHERE regexp_full_match(trim(user_id), '[0-9]{1,18}') AND regexp_full_match(movie_id, '[0-9]{1,18}')
  AND rating BETWEEN 0.5 AND 5.0 AND CAST(rating AS DOUBLE) * 2 = floor(CAST(rating AS DOUBLE) * 2)
  AND regexp_full_match(rated_at, '[0-9]{1,10}')
"""
