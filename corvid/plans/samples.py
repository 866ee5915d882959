"""Samples that make popular and rare things comparable."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators.folding import fold_by_key


def movie_rating_sample(current: DataFrame, k: int = 20, seed: int = 1, half_life_days: float = 365) -> DataFrame:
    """At most ``k`` random ratings per movie, drawn without replacement.

    Each draw picks among the ratings left with a chance in proportion to
    their weight, which halves with every ``half_life_days`` of age.  That
    equals giving every rating its log weight plus Gumbel noise and keeping the
    k greatest.  Keeping the greatest can be done part by part, and the noise
    is a hash of the rating and the seed, so nothing but the set of ratings and
    the seed matters."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "movie_id", "user_id", "rating", "rated_at"), 11)
    uniform = (bits + 0.5) / float(1 << 53)
    log_weight = F.unix_seconds("rated_at") * (np.log(2) / (half_life_days * 86400))
    scored = current.select("movie_id", "user_id", "rating", "rated_at",
                            (log_weight - F.log(-F.log(uniform))).alias("score"))

    def keep_greatest(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("movie_id", "ascending"), ("score", "descending"), ("user_id", "ascending")])
        movie = rows["movie_id"].to_numpy()
        place = np.arange(len(movie))
        first = np.maximum.accumulate(np.where(np.diff(movie, prepend=movie[0] - 1) != 0, place, 0))
        return rows.filter(pa.array(place - first < k))

    return fold_by_key(scored, ["movie_id"], keep_greatest).drop("score")
