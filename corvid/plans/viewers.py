"""What viewers do over time and by genre, over checked ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.joins import broadcast_lookup
from corvid.operators.spreading import ROWS_PER_TASK, spread
from corvid.plans.ratings import VALID_RATINGS_CTE
from corvid.sources.staging import stage

# What the movie list writes for a movie without genres.
NO_GENRES = "(no genres listed)"

# Ratings that a task puts in order.  It sorts them twice and groups them twice,
# so it gets fewer of them than a task that only gathers rows.
RATINGS_IN_ORDER = ROWS_PER_TASK // 8


def user_rating_sessions(valid: DataFrame, pause_minutes: int = 30, most_in_order: int = RATINGS_IN_ORDER) -> DataFrame:
    """Sittings of each user: ratings less than ``pause_minutes`` after the one
    before belong together.

    The ratings of a user meet in one task, which puts them in order and counts
    their sittings.  Users with more than ``most_in_order`` ratings would overload
    it; theirs stay spread over the tasks, and only time slots are put in order."""
    pause = pause_minutes * 60
    # Staged: the ratings are read to count them per user, and to find sittings.
    rated = stage(valid.dropna(subset=["user_id", "rated_at"]), "sitting-ratings")
    users = stage(rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")), "ratings-per-user")
    is_busy = F.col("_n") > most_in_order
    total, n_busy = users.select(F.coalesce(F.sum("_n"), F.lit(0)), F.count_if(is_busy)).first()
    if not n_busy:
        return _sittings_in_order(rated, total, pause)
    # Few, as each of them has so many ratings.
    busy = F.broadcast(users.where(is_busy).select("user_id"))
    of_busy = stage(rated.join(busy, "user_id", "left_semi"), "busy-ratings")
    return (_sittings_in_order(rated.join(busy, "user_id", "left_anti"), total, pause)
            .unionByName(_sittings_by_slot(of_busy, pause)))


def _sittings_in_order(rated: DataFrame, rows: int, pause: int) -> DataFrame:
    """Sittings found by going through all ratings of a user by time.

    A movie counts where its rating before, if any, is from an earlier sitting."""
    by_time = Window.partitionBy("user_id").orderBy("rated_at")
    same_movie = Window.partitionBy("user_id", "movie_id").orderBy("rated_at")
    rest = F.unix_seconds("rated_at") - F.unix_seconds(F.lag("rated_at").over(by_time))
    placed = (spread(rated, rows * ROWS_PER_TASK // RATINGS_IN_ORDER, "user_id")
              .withColumn("_start", F.when(rest.isNull() | (rest >= pause), F.col("rated_at")))
              .withColumn("session_start", F.last("_start", ignorenulls=True).over(by_time))
              .withColumn("_rated_before", F.lag("rated_at").over(same_movie)))
    is_new = F.col("_rated_before").isNull() | (F.col("_rated_before") < F.col("session_start"))
    return _sitting_counts(placed, F.count_if(F.col("movie_id").isNotNull() & is_new))


def _sittings_by_slot(rated: DataFrame, pause: int) -> DataFrame:
    """Sittings found by going through slots of the length of a pause.

    All ratings of a user within one slot are in the same sitting, and a user has
    no more slots than fit the time span, however many ratings arrive."""
    slotted = rated.withColumn("_slot", F.floor(F.unix_seconds("rated_at") / pause))
    slots = slotted.groupBy("user_id", "_slot").agg(F.min("rated_at").alias("_first"),
                                                    F.max("rated_at").alias("_last"))
    by_time = Window.partitionBy("user_id").orderBy("_slot")
    rest = F.unix_seconds("_first") - F.unix_seconds(F.lag("_last").over(by_time))
    starts = slots.withColumn("_start", F.when(rest.isNull() | (rest >= pause), F.col("_first")))
    sittings = starts.select("user_id", "_slot",
                             F.last("_start", ignorenulls=True).over(by_time).alias("session_start"))
    return _sitting_counts(slotted.join(sittings, ["user_id", "_slot"]), F.count_distinct("movie_id"))


def _sitting_counts(placed: DataFrame, n_movies: Column) -> DataFrame:
    """One row per sitting of ratings that carry its start."""
    return (placed.groupBy("user_id", "session_start")
            .agg(F.max("rated_at").alias("session_end"), F.count(F.lit(1)).alias("n_ratings"),
                 n_movies.alias("n_movies"), F.avg("rating").alias("avg_rating")))


USER_RATING_SESSIONS_SQL = f"""
WITH {VALID_RATINGS_CTE},
g AS (SELECT *, CASE WHEN rated_at - lag(rated_at) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
      FROM valid_ratings WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY rated_at, fresh DESC, movie_id, rating
                                 ROWS UNBOUNDED PRECEDING) AS session
      FROM g)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM s GROUP BY user_id, session
"""


def user_cohort_retention(valid: DataFrame) -> DataFrame:
    """Per month in which users gave their first rating, and per later month in
    which any of them rated: how many still did, and their share.

    Ratings shrink to one row per user and month first; months are counted
    since year 0, in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    months = valid.select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("_month")).distinct()
    joined = F.min("_month").over(Window.partitionBy("user_id"))
    active = (months.withColumn("_cohort", joined)
              .groupBy("_cohort", (F.col("_month") - F.col("_cohort")).cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # A row per pair of calendar months at most.  In its first month all of a cohort rated.
    size = F.max("active_users").over(Window.partitionBy("_cohort"))
    return (active.withColumn("cohort_size", size)
            .select(F.make_date(F.floor(F.col("_cohort") / 12).cast("int"),
                                (F.col("_cohort") % 12 + 1).cast("int"), F.lit(1)).alias("cohort"),
                    "months_since", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


USER_COHORT_RETENTION_SQL = f"""
WITH {VALID_RATINGS_CTE},
m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM valid_ratings),
c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_since, n.cohort_size,
       count(*) AS active_users, count(*) / n.cohort_size AS retention
FROM m JOIN c USING (user_id) JOIN n ON n.cohort = c.cohort
GROUP BY c.cohort, m.month, n.cohort_size
"""


def user_genre_profile(current: DataFrame, titles_clean: DataFrame) -> DataFrame:
    """Per user and genre they rated: ratings, their mean, and how far it lies
    above or below the mean of all the user's ratings.

    Every rating counts once for each genre of its movie and once for no
    genre; the latter rows give the user's own mean in the same pass."""
    names = F.array_distinct(F.split("genres", "\\|", -1))
    genres = titles_clean.select("movie_id", F.filter(
        names, lambda g: (g != "") & (g != NO_GENRES)).alias("_genres"))
    overall = F.array(F.lit(None).cast("string"))
    counted = (broadcast_lookup(current, genres, "movie_id", bound=titles_clean.select("movie_id", "genres"))
               .select("user_id", F.col("rating").cast("double").alias("rating"),
                       F.explode(F.concat(overall, F.coalesce("_genres", F.array().cast("array<string>"))))
                       .alias("genre"))
               .groupBy("user_id", "genre")
               .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    usual = F.max(F.when(F.col("genre").isNull(), F.col("avg_rating"))).over(Window.partitionBy("user_id"))
    return (counted.withColumn("preference", F.col("avg_rating") - usual)
            .where(F.col("genre").isNotNull())
            .select("user_id", "genre", "n_ratings", "avg_rating", "preference"))


USER_GENRE_PROFILE_SQL = f"""
WITH {VALID_RATINGS_CTE},
cur AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating
        FROM valid_ratings GROUP BY user_id, movie_id),
t AS (SELECT movie_id, max(title) AS title FROM movie_titles GROUP BY movie_id),
best AS (SELECT t.movie_id,
                (SELECT max(m.genres) FROM movie_titles m
                 WHERE m.movie_id = t.movie_id AND (m.title = t.title OR t.title IS NULL)) AS genres
         FROM t),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM best),
u AS (SELECT user_id, avg(rating) AS usual FROM cur GROUP BY user_id)
SELECT cur.user_id, genre, count(*) AS n_ratings, avg(rating) AS avg_rating,
       avg(rating) - any_value(usual) AS preference
FROM cur JOIN g USING (movie_id) JOIN u ON u.user_id = cur.user_id
WHERE genre NOT IN ('', '{NO_GENRES}') GROUP BY cur.user_id, genre
"""
