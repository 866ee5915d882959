"""Sittings of users, kept up to date while ratings arrive in any order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from corvid.plans.ratings import validate_ratings
from corvid.plans.viewers import USER_RATING_SESSIONS_SQL

CHANGES = "user_id bigint, first bigint, last bigint, n_ratings bigint, n_movies bigint, avg_rating double"


# Users are kept in this many groups, since every call for a group costs time.
USER_GROUPS = 1 << 14


def sittings(ratings: np.ndarray, pause: int) -> np.ndarray:
    """One row per sitting: user, first and last second, ratings, movies, half
    stars.  ``ratings`` are distinct, sorted rows (user, second, movie, half stars)."""
    if not len(ratings):
        return np.zeros((0, 6), np.int64)
    user, second, movie, stars = ratings.T
    opens = np.append(True, (np.diff(user) != 0) | (np.diff(second) >= pause))
    starts, sitting = np.flatnonzero(opens), np.cumsum(opens) - 1
    ends = np.append(starts[1:], len(ratings))
    order = np.lexsort((movie, sitting))
    new_movie = np.append(True, (np.diff(movie[order]) != 0) | (np.diff(sitting[order]) != 0))
    return np.column_stack((user[starts], second[starts], second[ends - 1], ends - starts,
                            np.bincount(sitting[order][new_movie]), np.add.reduceat(stars, starts)))


def _unknown(rows: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The distinct rows that are not among ``known``, in order."""
    both = np.concatenate([known, rows])
    order = np.lexsort(both.T[::-1])
    ranked = both[order]
    first = np.append(True, (ranked[1:] != ranked[:-1]).any(axis=1))[:len(both)]
    return ranked[first & (order >= len(known))]


def user_sessions(ratings: DataFrame, pause_minutes: int = 30, groups: int = USER_GROUPS) -> DataFrame:
    """Changed sittings of users whose ratings arrive (keys: user_id, session_start).

    The state is the set of distinct valid ratings of each of ``groups`` groups of
    users, so copies count once and a late rating can extend, join or open sittings
    however much later it comes.  A sitting that another one has taken in is sent
    once more, with no ratings.  A stream that is restarted needs the same ``groups``."""
    pause = pause_minutes * 60

    def update(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, 4)
        rows = [frame[["user_id", "second", "movie_id", "stars"]].to_numpy(np.int64) for frame in arrived]
        ratings = _unknown(np.concatenate([known, *rows]), known[:0])
        before, after = sittings(known, pause), sittings(ratings, pause)
        state.update((ratings.tobytes(),))
        gone = _unknown(before[:, :2], after[:, :2])
        changed = np.concatenate([_unknown(after, before), np.column_stack((gone, gone[:, 1], np.zeros((len(gone), 3), np.int64)))])
        user, first, last, n_ratings, n_movies, stars = changed.T
        mean = np.divide(stars / 2, n_ratings, out=np.full(len(changed), np.nan), where=n_ratings > 0)
        yield pd.DataFrame({"user_id": user, "first": first, "last": last, "n_ratings": n_ratings,
                            "n_movies": n_movies, "avg_rating": mean})

    valid, _ = validate_ratings(ratings)
    return (valid.select("user_id", F.unix_seconds("rated_at").alias("second"), "movie_id",
                         (F.col("rating") * 2).cast("bigint").alias("stars"))
            .withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(groups))).groupBy("users")
            .applyInPandasWithState(update, CHANGES, "ratings binary", "update", GroupStateTimeout.NoTimeout)
            .select("user_id", F.timestamp_seconds("first").alias("session_start"),
                    F.timestamp_seconds("last").alias("session_end"), "n_ratings", "n_movies", "avg_rating"))


STREAM_USER_SESSIONS_SQL = USER_RATING_SESSIONS_SQL
