"""Checked ratings: validation of the raw export and the analyses that read
the typed, repeat-free table it produces.

Validation keeps a row when the user id (outer spaces removed) and the movie
id are 1 to 18 ASCII digits, the rating is a whole multiple of 0.5 in
[0.5, 5.0], and ``rated_at`` is 1 to 10 ASCII digits of epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.numeric import is_digits
from corvid.functions.text import fold_accents
from corvid.functions.titles import clean_title, release_year_int
from corvid.operators.ordering import global_rank
from corvid.operators.spreading import spread
from corvid.sources.staging import stage

# Half-star rating values, lowest first.
HALF_STARS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def rejection_reason(raw: DataFrame):
    """The first failed check of a raw rating row, or null when it passes."""
    user = F.trim(F.col("user_id"))
    r2 = F.col("rating").cast("double") * 2
    return (F.when(F.col("user_id").isNull() | ~is_digits(user, 1, 18), F.lit("user_id"))
            .when(F.col("movie_id").isNull() | ~is_digits(F.col("movie_id"), 1, 18),
                  F.lit("movie_id"))
            .when(F.col("rating").isNull() | (F.col("rating") < 0.5) | (F.col("rating") > 5.0)
                  | (r2 != F.floor(r2)), F.lit("rating"))
            .when(F.col("rated_at").isNull() | ~is_digits(F.col("rated_at"), 1, 10),
                  F.lit("rated_at")))


def validate_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ratings into typed valid rows (repeats still in) and the
    rejected rows, unchanged, with a ``reason``."""
    checked = raw.withColumn("reason", rejection_reason(raw))
    valid = (checked.where(F.col("reason").isNull())
             .select(F.trim(F.col("user_id")).cast("bigint").alias("user_id"),
                     F.col("movie_id").cast("bigint").alias("movie_id"),
                     "rating",
                     F.timestamp_seconds(F.col("rated_at").cast("bigint")).alias("rated_at")))
    return valid, checked.where(F.col("reason").isNotNull())


def ratings_ingest_validate(raw: DataFrame) -> DataFrame:
    """The typed ratings table: each distinct valid row once."""
    valid, _ = validate_ratings(raw)
    return spread(valid, raw.count(), *valid.columns).distinct()


VALID_RATINGS_CTE = r"""
valid_ratings AS (
  SELECT DISTINCT CAST(trim(user_id) AS BIGINT) AS user_id, CAST(movie_id AS BIGINT) AS movie_id,
         rating, make_timestamp(CAST(rated_at AS BIGINT) * 1000000) AS rated_at
  FROM movie_ratings
  WHERE regexp_full_match(trim(user_id), '[0-9]{1,18}')
    AND regexp_full_match(movie_id, '[0-9]{1,18}')
    AND rating BETWEEN 0.5 AND 5.0 AND CAST(rating AS DOUBLE) * 2 = floor(CAST(rating AS DOUBLE) * 2)
    AND regexp_full_match(rated_at, '[0-9]{1,10}'))
"""

RATINGS_INGEST_VALIDATE_SQL = f"WITH {VALID_RATINGS_CTE} SELECT * FROM valid_ratings"


def ratings_rejection_summary(raw: DataFrame) -> DataFrame:
    """Raw rows per first failed check ('valid' when none fails)."""
    return (raw.select(F.coalesce(rejection_reason(raw), F.lit("valid")).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")))


RATINGS_REJECTION_SUMMARY_SQL = """
SELECT CASE
         WHEN user_id IS NULL OR NOT regexp_full_match(trim(user_id), '[0-9]{1,18}') THEN 'user_id'
         WHEN movie_id IS NULL OR NOT regexp_full_match(movie_id, '[0-9]{1,18}') THEN 'movie_id'
         WHEN rating IS NULL OR rating < 0.5 OR rating > 5.0
              OR CAST(rating AS DOUBLE) * 2 <> floor(CAST(rating AS DOUBLE) * 2) THEN 'rating'
         WHEN rated_at IS NULL OR NOT regexp_full_match(rated_at, '[0-9]{1,10}') THEN 'rated_at'
         ELSE 'valid' END AS reason,
       count(*) AS n_rows
FROM movie_ratings GROUP BY 1
"""


def latest_ratings(valid: DataFrame, rows: int = 0) -> DataFrame:
    """One current rating per (user, movie): the latest ``rated_at`` wins,
    then the greater rating; ``n_versions`` counts the pair's distinct rows.

    Rows are hashed once by (user, movie) -- no pair is hot, so no task is
    overloaded -- and both the removal of repeats and the per-pair aggregate
    then run inside that one shuffle, in more tasks the more ``rows`` there are.
    The (time, rating) pair is packed into
    one long -- epoch seconds times 16 plus twice the rating, which is 1..10
    for a valid rating -- so the latest version is a plain hash-aggregated
    ``max``."""
    return latest_of_versions(spread(valid, rows, "user_id", "movie_id").distinct().withColumn("n_versions", F.lit(1)))


def latest_of_versions(rows: DataFrame) -> DataFrame:
    """``latest_ratings`` of rows that each stand for ``n_versions`` distinct
    ones, the latest of which they show."""
    packed = F.unix_seconds(F.col("rated_at")) * 16 + (F.col("rating") * 2).cast("bigint")
    return (rows.groupBy("user_id", "movie_id")
            .agg(F.max(packed).alias("_packed"), F.sum("n_versions").alias("n_versions"))
            .select("user_id", "movie_id",
                    ((F.col("_packed") % 16) / 2).cast("float").alias("rating"),
                    F.timestamp_seconds(F.floor(F.col("_packed") / 16)).alias("rated_at"),
                    "n_versions"))


RATINGS_LATEST_PER_USER_MOVIE_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
       count(*) AS n_versions
FROM valid_ratings GROUP BY user_id, movie_id
"""


def movie_titles_clean(titles: DataFrame) -> DataFrame:
    """One row per movie id: the greatest non-null title, and the greatest
    non-null genres among the rows carrying that title (among all rows when
    every title is null)."""
    best = F.max(F.struct("title", "genres"))
    return (titles.groupBy("movie_id").agg(best.alias("_best"))
            .select("movie_id", F.col("_best.title").alias("title"),
                    F.col("_best.genres").alias("genres")))


MOVIE_TITLES_CLEAN_SQL = """
WITH t AS (SELECT movie_id, max(title) AS title FROM movie_titles GROUP BY movie_id)
SELECT t.movie_id, t.title,
       (SELECT max(m.genres) FROM movie_titles m
        WHERE m.movie_id = t.movie_id AND (m.title = t.title OR t.title IS NULL)) AS genres
FROM t
"""


def _utc_date(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def movie_titles_folded(titles_clean: DataFrame) -> DataFrame:
    """Titles beside what they are without accents, for searches typed without."""
    return titles_clean.select("movie_id", "title", fold_accents("title").alias("folded_title"))


def user_activity_summary(valid: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating, first and last time."""
    return valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"), F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"))


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, min(rated_at) AS first_at, max(rated_at) AS last_at
FROM valid_ratings GROUP BY user_id
"""


def monthly_rating_counts(valid: DataFrame, rows: int = 0) -> DataFrame:
    """Per UTC calendar month with ratings: ratings, users, movies, mean.

    Users and movies of a month are counted by tasks that each hold some of them,
    more tasks the more ``rows`` there are."""
    def member(is_user: bool, column: str):
        return F.struct(F.lit(is_user).alias("is_user"), F.col(column).alias("id"))

    keys = ["month", "is_user", "id"]
    members = valid.select(F.trunc(_utc_date(F.col("rated_at")), "month").alias("month"), "rating",
                           F.inline(F.array(member(True, "user_id"), member(False, "movie_id"))))
    counted = spread(members, 2 * rows, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_sum"))
    n = F.sum(F.when(F.col("is_user"), F.col("_n")))
    return counted.groupBy("month").agg(
        n.alias("n_ratings"), F.count_if("is_user").alias("n_users"), F.count_if(~F.col("is_user")).alias("n_movies"),
        (F.sum(F.when(F.col("is_user"), F.col("_sum"))) / n).alias("avg_rating"))


MONTHLY_RATING_COUNTS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating
FROM valid_ratings GROUP BY 1
"""


def _star_column(value: float) -> str:
    whole, half = str(value).split(".")
    return f"n_{whole}_{half}"


def movie_rating_distribution(valid: DataFrame) -> DataFrame:
    """Per movie, valid ratings on each half-star value (0 when none)."""
    return valid.groupBy("movie_id").agg(
        *[F.count_if(F.col("rating") == v).alias(_star_column(v)) for v in HALF_STARS])


MOVIE_RATING_DISTRIBUTION_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, {", ".join(f"count(*) FILTER (WHERE rating = {v}) AS {_star_column(v)}"
                            for v in HALF_STARS)}
FROM valid_ratings GROUP BY movie_id
"""


def top_movies_min_votes(valid: DataFrame, titles_clean: DataFrame, min_votes: int = 100) -> DataFrame:
    """Movies with at least ``min_votes`` valid ratings, best mean first (then
    more ratings, then lower id), with titles and a rank."""
    per_movie = (valid.groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
                 .where(F.col("n_ratings") >= min_votes))
    titled = per_movie.join(titles_clean.select("movie_id", "title"), "movie_id", "left")
    ranked = global_rank(titled, [("avg_rating", False), ("n_ratings", False), ("movie_id", True)])
    return ranked.select("rank", "movie_id", "title", "n_ratings", "avg_rating")


TOP_MOVIES_MIN_VOTES_SQL = f"""
WITH {VALID_RATINGS_CTE},
t AS (SELECT movie_id, max(title) AS title FROM movie_titles GROUP BY movie_id),
m AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
      FROM valid_ratings GROUP BY movie_id HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, m.movie_id) AS INTEGER) AS rank,
       m.movie_id, t.title, n_ratings, avg_rating
FROM m LEFT JOIN t ON m.movie_id = t.movie_id
"""


def movie_bias_baseline(current: DataFrame, damping: float = 25.0) -> DataFrame:
    """Damped per-movie bias over current ratings: with ``mu`` the mean of all
    current ratings, bias = sum(rating - mu) / (n + damping).

    One aggregate per movie, staged once; ``mu`` is computed from the staged
    per-movie sums, so the ratings are read once."""
    per_movie = stage(current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("_sum")),
        "movie-sums")
    mu = F.lit(per_movie.select(F.sum("_sum") / F.sum("n")).first()[0]).cast("double")
    return per_movie.select(
        "movie_id", "n", mu.alias("mu"),
        ((F.col("_sum") - F.col("n") * mu) / (F.col("n") + F.lit(float(damping)))).alias("bias")
    ).withColumn("predicted", F.col("mu") + F.col("bias"))


MOVIE_BIAS_BASELINE_SQL = f"""
WITH {VALID_RATINGS_CTE},
cur AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating
        FROM valid_ratings GROUP BY user_id, movie_id),
mu AS (SELECT avg(CAST(rating AS DOUBLE)) AS mu FROM cur)
SELECT movie_id, count(*) AS n, mu.mu AS mu,
       sum(CAST(rating AS DOUBLE) - mu.mu) / (count(*) + 25) AS bias,
       mu.mu + sum(CAST(rating AS DOUBLE) - mu.mu) / (count(*) + 25) AS predicted
FROM cur, mu GROUP BY movie_id, mu.mu
"""


def ratings_by_release_year(valid: DataFrame, titles_clean: DataFrame) -> DataFrame:
    """Per release year of titled movies: rated movies, ratings, mean rating.

    Ratings are reduced to one row per movie before the title join, so the
    join never sees a hot movie's rows."""
    per_movie = valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_sum"))
    titled = per_movie.join(titles_clean.select("movie_id", "title"), "movie_id", "inner")
    return titled.groupBy(release_year_int(F.col("title")).alias("release_year")).agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum("_n").alias("n_ratings"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"))


RATINGS_BY_RELEASE_YEAR_SQL = f"""
WITH {VALID_RATINGS_CTE},
t AS (SELECT movie_id, max(title) AS title FROM movie_titles GROUP BY movie_id)
SELECT CAST(NULLIF(regexp_extract(t.title, '\\((\\d{{4}})\\)', 1), '') AS INTEGER) AS release_year,
       count(DISTINCT v.movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid_ratings v JOIN t ON v.movie_id = t.movie_id GROUP BY 1
"""


def movie_stats_summary(valid: DataFrame, rows: int = 0) -> DataFrame:
    """Per movie over checked ratings: rows, distinct users, unrounded mean
    and the latest rating time -- the table ``merge_movie_stats`` keeps."""
    return spread(valid, rows, "movie_id", "user_id").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.count_distinct("user_id").alias("distinct_viewers"),
        F.avg("rating").alias("avg_rating"), F.max("rated_at").alias("last_rated_at"))


MOVIE_STATS_UPSERT_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS ratings_count, count(DISTINCT user_id) AS distinct_viewers,
       avg(rating) AS avg_rating, max(rated_at) AS last_rated_at
FROM valid_ratings GROUP BY movie_id
"""


def genre_rating_summary(valid: DataFrame, titles_clean: DataFrame) -> DataFrame:
    """Per genre of the movie list: titled movies with valid ratings, their
    valid ratings and mean rating.  A movie counts once in each of its genres
    (names split at '|', empty names skipped); movies without genres are left
    out.  Ratings are reduced per movie before the genre join."""
    per_movie = valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_sum"))
    genres = (titles_clean.select("movie_id", F.explode(F.split("genres", "\\|", -1)).alias("genre"))
              .where(F.col("genre") != "").distinct())
    return (per_movie.join(genres, "movie_id").groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("_n").alias("n_ratings"),
                 (F.sum("_sum") / F.sum("_n")).alias("avg_rating")))


GENRE_RATING_SUMMARY_SQL = f"""
WITH {VALID_RATINGS_CTE},
t AS (SELECT movie_id, max(title) AS title FROM movie_titles GROUP BY movie_id),
best AS (SELECT t.movie_id,
                (SELECT max(m.genres) FROM movie_titles m
                 WHERE m.movie_id = t.movie_id AND (m.title = t.title OR t.title IS NULL)) AS genres
         FROM t),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM best)
SELECT genre, count(DISTINCT v.movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid_ratings v JOIN g ON v.movie_id = g.movie_id
WHERE genre <> '' GROUP BY genre
"""


def user_rating_drift(current: DataFrame, k: int = 10) -> DataFrame:
    """Per user over current ratings: the mean of their first ``k`` and of
    their latest ``k`` ratings by time (ties by movie id), and the change.

    Users with fewer than 2k ratings share ratings between the two ends.  A user
    has one current rating per movie, so the movie list bounds what one user's
    window puts in order."""
    user = Window.partitionBy("user_id")
    placed = current.select("user_id", "rating", F.count(F.lit(1)).over(user).alias("_n"),
                            F.row_number().over(user.orderBy("rated_at", "movie_id")).alias("_place"))
    first, latest = F.col("_place") <= k, F.col("_place") > F.col("_n") - k
    return (placed.groupBy("user_id")
            .agg(F.count_if(first).alias("n_first"), F.avg(F.when(first, F.col("rating"))).alias("first_avg"),
                 F.avg(F.when(latest, F.col("rating"))).alias("latest_avg"))
            .withColumn("drift", F.col("latest_avg") - F.col("first_avg")))


USER_RATING_DRIFT_SQL = f"""
WITH {VALID_RATINGS_CTE},
cur AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
        FROM valid_ratings GROUP BY user_id, movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) AS a,
             row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) AS d
      FROM cur)
SELECT user_id, count(*) FILTER (WHERE a <= 10) AS n_first,
       avg(rating) FILTER (WHERE a <= 10) AS first_avg,
       avg(rating) FILTER (WHERE d <= 10) AS latest_avg,
       avg(rating) FILTER (WHERE d <= 10) - avg(rating) FILTER (WHERE a <= 10) AS drift
FROM r GROUP BY user_id
"""


def movie_title_duplicates(titles_clean: DataFrame) -> DataFrame:
    """Groups of movie ids listed under the same cleaned title and release
    year (years removed, white space collapsed and trimmed; null years equal):
    the title, year, number of ids and the least and greatest id.  Only
    groups of two or more ids; untitled movies are left out.  A group is
    summarised by counts, never listed, so a very common title stays one
    small row."""
    keyed = (titles_clean.where(F.col("title").isNotNull())
             .select(clean_title(F.col("title")).alias("title"),
                     release_year_int(F.col("title")).alias("release_year"), "movie_id"))
    return (keyed.groupBy("title", "release_year")
            .agg(F.count_distinct("movie_id").alias("n_ids"), F.min("movie_id").alias("first_id"),
                 F.max("movie_id").alias("last_id"))
            .where(F.col("n_ids") >= 2))


MOVIE_TITLE_DUPLICATES_SQL = r"""
WITH t AS (SELECT movie_id, max(title) AS title FROM movie_titles GROUP BY movie_id),
k AS (SELECT movie_id,
             regexp_replace(regexp_replace(regexp_replace(title, '\(\d{4}\)', '', 'g'),
                                           '[ \t\n\r\f\v]+', ' ', 'g'), '^ | $', '', 'g') AS title,
             CAST(NULLIF(regexp_extract(title, '\((\d{4})\)', 1), '') AS INTEGER) AS release_year
      FROM t WHERE title IS NOT NULL)
SELECT title, release_year, count(DISTINCT movie_id) AS n_ids, min(movie_id) AS first_id,
       max(movie_id) AS last_id
FROM k GROUP BY title, release_year HAVING count(DISTINCT movie_id) >= 2
"""
