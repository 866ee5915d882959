"""People of a social site and their friend counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.numeric import round_half_up
from corvid.operators.sql import sql_over_view, unique_view_name

# Surrounding white space, as Java's \s defines it.
_OUTER_SPACE = "^\\s+|\\s+$"


def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """Unrounded mean friend count per age (null age is one group)."""
    return people.groupBy("age").agg(F.avg("num_friends").alias("avg_num_friends"))


AVG_FRIENDS_BY_AGE_SQL = """
SELECT age, avg(num_friends) AS avg_num_friends FROM friend_profiles GROUP BY age
"""


def avg_friends_by_age_rounded(people: DataFrame, scale: int = 2) -> DataFrame:
    """Mean friend count per age rounded half up, by age (null first)."""
    return (people.groupBy("age")
            .agg(round_half_up(F.avg("num_friends"), scale).alias("avg_num_friends"))
            .orderBy(F.col("age").asc_nulls_first()))


AVG_FRIENDS_BY_AGE_ROUNDED_SQL = """
SELECT age,
       CAST(round(CAST(CAST(avg(num_friends) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)
         AS avg_num_friends
FROM friend_profiles GROUP BY age ORDER BY age NULLS FIRST
"""


def people_in_age_range(spark: SparkSession, people: DataFrame, lo: int = 13, hi: int = 19,
                        view: str | None = None) -> DataFrame:
    """People with ``lo <= age <= hi``, youngest first, through SQL over a
    temporary view named ``view`` (a fresh name by default); repeated rows
    are kept."""
    return sql_over_view(spark, people, view or unique_view_name("people"), f"""
        SELECT id, name, age, num_friends FROM {{view}}
        WHERE age BETWEEN {int(lo)} AND {int(hi)}
        ORDER BY age, id""")


TEEN_PEOPLE_SQL = """
SELECT id, name, age, num_friends FROM friend_profiles
WHERE age BETWEEN 13 AND 19 ORDER BY age, id
"""


def validate_people(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw people into typed valid rows and rejected rows.

    Valid: age 1..119, num_friends >= 0, and a name that is not blank; the
    name is trimmed of surrounding white space.  Rejected rows keep their
    columns unchanged plus ``reason``, the first check they fail."""
    trimmed = F.regexp_replace(F.col("name"), _OUTER_SPACE, "")
    reason = (F.when(F.col("age").isNull() | ~F.col("age").between(1, 119), F.lit("age"))
              .when(F.col("num_friends").isNull() | (F.col("num_friends") < 0),
                    F.lit("num_friends"))
              .when(F.col("name").isNull() | (trimmed == ""), F.lit("name")))
    checked = raw.withColumn("reason", reason)
    valid = (checked.where(F.col("reason").isNull())
             .select("id", trimmed.alias("name"), "age", "num_friends"))
    rejected = checked.where(F.col("reason").isNotNull())
    return valid, rejected


def people_ingest_validate(raw: DataFrame) -> DataFrame:
    """Valid people, one row per id (rows sharing an id are copies)."""
    valid, _ = validate_people(raw)
    return valid.dropDuplicates(["id"])


VALID_PEOPLE_CTE = r"""
valid_people AS (
  SELECT DISTINCT id,
         regexp_replace(name, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS name, age, num_friends
  FROM friend_profiles
  WHERE age BETWEEN 1 AND 119 AND num_friends >= 0 AND name IS NOT NULL
    AND regexp_replace(name, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') <> '')
"""

PEOPLE_INGEST_VALIDATE_SQL = f"WITH {VALID_PEOPLE_CTE} SELECT * FROM valid_people"


def friends_by_age_band(valid: DataFrame, width: int = 10) -> DataFrame:
    """Friend counts per age band (age rounded down to a multiple of
    ``width``): people, mean, least and greatest."""
    band = (F.floor(F.col("age") / width) * width).cast("int")
    return valid.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_people"),
        F.avg("num_friends").alias("avg_num_friends"),
        F.min("num_friends").alias("min_num_friends"),
        F.max("num_friends").alias("max_num_friends"))


FRIENDS_BY_AGE_BAND_SQL = f"""
WITH {VALID_PEOPLE_CTE}
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS band, count(*) AS n_people,
       avg(num_friends) AS avg_num_friends, min(num_friends) AS min_num_friends,
       max(num_friends) AS max_num_friends
FROM valid_people GROUP BY 1
"""


def friends_age_regression(valid: DataFrame) -> DataFrame:
    """Least-squares line of friends against age: n, slope, intercept, r2.
    When every age is equal the slope and r2 are null and the intercept is
    the mean friend count."""
    y, x = F.col("num_friends").cast("double"), F.col("age").cast("double")
    return valid.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.avg(y).alias("_mean")).select(
        "n", "slope",
        F.when(F.col("slope").isNull(), F.col("_mean")).otherwise(F.col("_intercept"))
        .alias("intercept"),
        F.when(F.col("slope").isNotNull(), F.col("_r2")).alias("r2"))


FRIENDS_AGE_REGRESSION_SQL = f"""
WITH {VALID_PEOPLE_CTE}
SELECT count(*) AS n, regr_slope(num_friends, age) AS slope,
       CASE WHEN regr_slope(num_friends, age) IS NULL THEN avg(num_friends)
            ELSE regr_intercept(num_friends, age) END AS intercept,
       CASE WHEN regr_slope(num_friends, age) IS NOT NULL THEN regr_r2(num_friends, age) END AS r2
FROM valid_people
"""
