"""Weather-station readings.

Temperatures are in tenths of a degree Celsius.  The raw analyses take the
measure exactly as written ('TMIN' and 'TMAX'; 'tmin ' is not one), count the
sentinel -9999 as a reading and ignore quality flags; the checked analyses
read the output of ``weather_ingest_validate`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.numeric import tenths_to_units
from corvid.operators.relational import filter_any_field

TEMPERATURE_MEASURES = ("TMIN", "TMAX")
# Measures a checked observation may carry.
KNOWN_MEASURES = ("TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "SNWD")
# Value the export writes for a missing reading.
MISSING_VALUE = -9999.0
TEXT_FIELDS = ("station_id", "measure", "m_flag", "q_flag", "s_flag", "obs_time")


def _temperatures(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("measure").isin(*TEMPERATURE_MEASURES) & F.col("value").isNotNull())


def station_extremes(readings: DataFrame) -> DataFrame:
    """Per station, over pooled TMIN and TMAX rows: the greatest Celsius value
    with its measure ('TMAX' when both hold it) and the least with its
    measure ('TMIN' when both hold it).

    One pass of four plain min/max aggregates per station; the measure of
    each extreme follows from which of them reaches it."""
    c = tenths_to_units(F.col("value"))
    is_max = F.col("measure") == "TMAX"
    per_station = _temperatures(readings).groupBy("station_id").agg(
        F.max(F.when(is_max, c)).alias("_tmax_hi"), F.max(F.when(~is_max, c)).alias("_tmin_hi"),
        F.min(F.when(is_max, c)).alias("_tmax_lo"), F.min(F.when(~is_max, c)).alias("_tmin_lo"))
    hi = F.greatest("_tmax_hi", "_tmin_hi")
    lo = F.least("_tmax_lo", "_tmin_lo")
    return per_station.select(
        "station_id",
        F.when(F.col("_tmax_hi") == hi, F.lit("TMAX")).otherwise(F.lit("TMIN")).alias("max_measure"),
        hi.alias("max_c"),
        F.when(F.col("_tmin_lo") == lo, F.lit("TMIN")).otherwise(F.lit("TMAX")).alias("min_measure"),
        lo.alias("min_c"))


STATION_EXTREMES_SQL = """
WITH t AS (
  SELECT station_id, measure, CAST(value AS DOUBLE) / 10 AS c FROM station_readings
  WHERE measure IN ('TMIN', 'TMAX') AND value IS NOT NULL),
s AS (
  SELECT station_id, max(c) AS hi, min(c) AS lo,
         max(c) FILTER (WHERE measure = 'TMAX') AS tmax_hi,
         min(c) FILTER (WHERE measure = 'TMIN') AS tmin_lo
  FROM t GROUP BY station_id)
SELECT station_id,
       CASE WHEN tmax_hi = hi THEN 'TMAX' ELSE 'TMIN' END AS max_measure, hi AS max_c,
       CASE WHEN tmin_lo = lo THEN 'TMIN' ELSE 'TMAX' END AS min_measure, lo AS min_c
FROM s
"""


def station_measure_extremes(readings: DataFrame) -> DataFrame:
    """Per station and measure: the least TMIN or the greatest TMAX in
    Celsius (null when all of the pair's values are null)."""
    c = tenths_to_units(F.col("value"))
    return (readings.where(F.col("measure").isin(*TEMPERATURE_MEASURES))
            .groupBy("station_id", "measure")
            .agg(F.when(F.col("measure") == "TMIN", F.min(c)).otherwise(F.max(c)).alias("value_c")))


STATION_MEASURE_EXTREMES_SQL = """
SELECT station_id, measure,
       CASE WHEN measure = 'TMIN' THEN min(CAST(value AS DOUBLE) / 10)
            ELSE max(CAST(value AS DOUBLE) / 10) END AS value_c
FROM station_readings WHERE measure IN ('TMIN', 'TMAX') GROUP BY station_id, measure
"""


def station_min_temp(readings: DataFrame) -> DataFrame:
    """Per station with TMIN rows: the least TMIN in raw tenths, labelled."""
    return (readings.where(F.col("measure") == "TMIN")
            .groupBy("station_id").agg(F.min("value").alias("value"))
            .withColumn("measure", F.lit("TMIN")))


STATION_MIN_TEMP_SQL = """
SELECT station_id, min(value) AS value, 'TMIN' AS measure
FROM station_readings WHERE measure = 'TMIN' GROUP BY station_id
"""


def station_min_max_outer(readings: DataFrame) -> DataFrame:
    """Per station: highest TMAX and lowest TMIN in Celsius side by side, a
    missing side null.  The same rows a full outer join of the two per-station
    results gives, computed in one aggregate over one scan."""
    c = tenths_to_units(F.col("value"))
    return _temperatures(readings).groupBy("station_id").agg(
        F.max(F.when(F.col("measure") == "TMAX", c)).alias("tmax_c"),
        F.min(F.when(F.col("measure") == "TMIN", c)).alias("tmin_c"))


STATION_MIN_MAX_OUTER_SQL = """
WITH hi AS (SELECT station_id, max(CAST(value AS DOUBLE) / 10) AS tmax_c FROM station_readings
            WHERE measure = 'TMAX' AND value IS NOT NULL GROUP BY station_id),
     lo AS (SELECT station_id, min(CAST(value AS DOUBLE) / 10) AS tmin_c FROM station_readings
            WHERE measure = 'TMIN' AND value IS NOT NULL GROUP BY station_id)
SELECT coalesce(hi.station_id, lo.station_id) AS station_id, tmax_c, tmin_c
FROM hi FULL OUTER JOIN lo ON hi.station_id = lo.station_id
"""


def station_value_lists(readings: DataFrame) -> DataFrame:
    """Per station and temperature measure, every Celsius reading, sorted,
    repeats kept.  The list is the result, so each one is built whole in one
    task; lists merge from per-task partial lists."""
    return (_temperatures(readings).groupBy("station_id", "measure")
            .agg(F.sort_array(F.collect_list(tenths_to_units(F.col("value")))).alias("values_c")))


STATION_VALUE_LISTS_SQL = """
SELECT station_id, measure, list_sort(list(CAST(value AS DOUBLE) / 10)) AS values_c
FROM station_readings WHERE measure IN ('TMIN', 'TMAX') AND value IS NOT NULL
GROUP BY station_id, measure
"""


def weather_global_extremes(readings: DataFrame) -> DataFrame:
    """Least and greatest temperature in Celsius over all stations."""
    c = tenths_to_units(F.col("value"))
    return _temperatures(readings).agg(F.min(c).alias("min_c"), F.max(c).alias("max_c"))


WEATHER_GLOBAL_EXTREMES_SQL = """
SELECT min(CAST(value AS DOUBLE) / 10) AS min_c, max(CAST(value AS DOUBLE) / 10) AS max_c
FROM station_readings WHERE measure IN ('TMIN', 'TMAX') AND value IS NOT NULL
"""


def any_field_temperature_rows(readings: DataFrame) -> DataFrame:
    """Rows in which any text field is exactly 'TMIN' or 'TMAX'."""
    return filter_any_field(readings, TEXT_FIELDS, TEMPERATURE_MEASURES).select(
        "station_id", "obs_date", "measure", "value", "m_flag", "q_flag", "s_flag", "obs_time")


ANY_FIELD_TEMPERATURE_ROWS_SQL = """
SELECT * FROM station_readings
WHERE station_id IN ('TMIN', 'TMAX') OR measure IN ('TMIN', 'TMAX') OR m_flag IN ('TMIN', 'TMAX')
   OR q_flag IN ('TMIN', 'TMAX') OR s_flag IN ('TMIN', 'TMAX') OR obs_time IN ('TMIN', 'TMAX')
"""


def observation_date(obs_date):
    """An integer yyyymmdd as a date when it names a real calendar day, else
    null.  The check is integer arithmetic (leap years included); a date is
    built only for days that pass it."""
    year = F.floor(obs_date / 10000).cast("int")
    month = (F.floor(obs_date / 100) % 100).cast("int")
    day = (obs_date % 100).cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (F.when(month == 2, F.when(leap, 29).otherwise(28))
                     .when(month.isin(4, 6, 9, 11), 30).otherwise(31))
    ok = (obs_date.between(10000101, 99991231) & month.between(1, 12)
          & day.between(1, 31) & (day <= days_in_month))
    return F.when(ok, F.make_date(year, month, day))


def validate_weather(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw readings into checked observations and rejected rows.

    Valid: a real calendar date, a known measure once trimmed and upper-cased,
    a value that is neither null nor the -9999 sentinel, and no quality flag.
    Rejected rows keep their columns plus ``reason``, the first failed check."""
    day = observation_date(F.col("obs_date"))
    measure = F.upper(F.regexp_replace(F.col("measure"), "^\\s+|\\s+$", ""))
    reason = (F.when(day.isNull(), F.lit("obs_date"))
              .when(~measure.isin(*KNOWN_MEASURES), F.lit("measure"))
              .when(F.col("value").isNull() | (F.col("value") == MISSING_VALUE), F.lit("value"))
              .when(F.col("q_flag").isNotNull() & (F.col("q_flag") != ""), F.lit("q_flag")))
    checked = raw.withColumn("reason", reason)
    valid = (checked.where(F.col("reason").isNull())
             .select("station_id", day.alias("obs_date"), measure.alias("measure"), "value",
                     "m_flag", "s_flag", "obs_time"))
    return valid, checked.where(F.col("reason").isNotNull())


def weather_ingest_validate(raw: DataFrame) -> DataFrame:
    """Checked observations, repeats removed."""
    valid, _ = validate_weather(raw)
    return valid.distinct()


VALID_WEATHER_CTE = r"""
parsed AS (
  SELECT *, upper(regexp_replace(measure, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS m,
         CASE WHEN obs_date BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM station_readings),
valid_weather AS (
  SELECT DISTINCT station_id, d AS obs_date, m AS measure, value, m_flag, s_flag, obs_time
  FROM parsed
  WHERE d IS NOT NULL AND m IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD')
    AND value IS NOT NULL AND value <> -9999 AND (q_flag IS NULL OR q_flag = ''))
"""

WEATHER_INGEST_VALIDATE_SQL = f"WITH {VALID_WEATHER_CTE} SELECT * FROM valid_weather"


def station_coverage(valid: DataFrame) -> DataFrame:
    """Per station: first and last date, distinct days, rows per measure."""
    counts = [F.count_if(F.col("measure") == m).alias(f"n_{m.lower()}")
              for m in ("TMIN", "TMAX", "TAVG", "PRCP", "SNOW", "SNWD")]
    return valid.groupBy("station_id").agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        F.count_distinct("obs_date").alias("n_days"), *counts)


STATION_COVERAGE_SQL = f"""
WITH {VALID_WEATHER_CTE}
SELECT station_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(DISTINCT obs_date) AS n_days,
       count(*) FILTER (WHERE measure = 'TMIN') AS n_tmin,
       count(*) FILTER (WHERE measure = 'TMAX') AS n_tmax,
       count(*) FILTER (WHERE measure = 'TAVG') AS n_tavg,
       count(*) FILTER (WHERE measure = 'PRCP') AS n_prcp,
       count(*) FILTER (WHERE measure = 'SNOW') AS n_snow,
       count(*) FILTER (WHERE measure = 'SNWD') AS n_snwd
FROM valid_weather GROUP BY station_id
"""


def station_daily_range(valid: DataFrame) -> DataFrame:
    """Per station and day with both a TMIN and a TMAX: least TMIN, greatest
    TMAX and their difference, in Celsius."""
    v = F.col("value").cast("double")
    daily = (valid.where(F.col("measure").isin(*TEMPERATURE_MEASURES))
             .groupBy("station_id", "obs_date")
             .agg(F.min(F.when(F.col("measure") == "TMIN", v)).alias("_lo"),
                  F.max(F.when(F.col("measure") == "TMAX", v)).alias("_hi")))
    return (daily.where(F.col("_lo").isNotNull() & F.col("_hi").isNotNull())
            .select("station_id", "obs_date", (F.col("_lo") / 10).alias("tmin_c"),
                    (F.col("_hi") / 10).alias("tmax_c"))
            .withColumn("range_c", F.col("tmax_c") - F.col("tmin_c")))


STATION_DAILY_RANGE_SQL = f"""
WITH {VALID_WEATHER_CTE},
d AS (SELECT station_id, obs_date,
             min(CAST(value AS DOUBLE)) FILTER (WHERE measure = 'TMIN') / 10 AS tmin_c,
             max(CAST(value AS DOUBLE)) FILTER (WHERE measure = 'TMAX') / 10 AS tmax_c
      FROM valid_weather GROUP BY station_id, obs_date)
SELECT station_id, obs_date, tmin_c, tmax_c, tmax_c - tmin_c AS range_c
FROM d WHERE tmin_c IS NOT NULL AND tmax_c IS NOT NULL
"""


def station_monthly_extremes(valid: DataFrame) -> DataFrame:
    """Per station and month with temperature rows: least TMIN and greatest
    TMAX in Celsius, and the number of days with either."""
    v = F.col("value").cast("double")
    return (valid.where(F.col("measure").isin(*TEMPERATURE_MEASURES))
            .groupBy("station_id", F.trunc("obs_date", "month").alias("month"))
            .agg((F.min(F.when(F.col("measure") == "TMIN", v)) / 10).alias("min_tmin_c"),
                 (F.max(F.when(F.col("measure") == "TMAX", v)) / 10).alias("max_tmax_c"),
                 F.count_distinct("obs_date").alias("n_days")))


STATION_MONTHLY_EXTREMES_SQL = f"""
WITH {VALID_WEATHER_CTE}
SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       min(CAST(value AS DOUBLE)) FILTER (WHERE measure = 'TMIN') / 10 AS min_tmin_c,
       max(CAST(value AS DOUBLE)) FILTER (WHERE measure = 'TMAX') / 10 AS max_tmax_c,
       count(DISTINCT obs_date) AS n_days
FROM valid_weather WHERE measure IN ('TMIN', 'TMAX') GROUP BY 1, 2
"""


def station_precipitation_totals(valid: DataFrame) -> DataFrame:
    """Per station and month with checked PRCP readings: total precipitation
    in millimetres (readings are tenths of a millimetre), days with a
    reading and days with a reading above zero."""
    v = F.col("value").cast("double")
    return (valid.where(F.col("measure") == "PRCP")
            .groupBy("station_id", F.trunc("obs_date", "month").alias("month"))
            .agg((F.sum(v) / 10).alias("total_mm"),
                 F.count_distinct("obs_date").alias("n_days"),
                 F.count_distinct(F.when(v > 0, F.col("obs_date"))).alias("n_wet_days")))


STATION_PRECIPITATION_TOTALS_SQL = f"""
WITH {VALID_WEATHER_CTE}
SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       sum(CAST(value AS DOUBLE)) / 10 AS total_mm, count(DISTINCT obs_date) AS n_days,
       count(DISTINCT CASE WHEN value > 0 THEN obs_date END) AS n_wet_days
FROM valid_weather WHERE measure = 'PRCP' GROUP BY 1, 2
"""


def station_anomaly_days(valid: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Checked TMAX readings more than ``threshold`` sample standard
    deviations from their station's mean TMAX for the same calendar month
    (over all years), with the mean, deviation and z-score in Celsius.

    A station has few readings per day, so the years observed bound what one
    window holds, and the readings are checked and shuffled once."""
    month = Window.partitionBy("station_id", F.month("obs_date"))
    tmax_c = tenths_to_units(F.col("value"))
    z = (F.col("tmax_c") - F.col("mean_c")) / F.col("std_c")
    return (valid.where(F.col("measure") == "TMAX")
            .select("station_id", "obs_date", tmax_c.alias("tmax_c"), F.avg(tmax_c).over(month).alias("mean_c"),
                    F.stddev_samp(tmax_c).over(month).alias("std_c"))
            .where((F.col("std_c") > 0) & (F.abs(z) > threshold)).withColumn("z", z))


STATION_ANOMALY_DAYS_SQL = f"""
WITH {VALID_WEATHER_CTE},
t AS (SELECT station_id, obs_date, month(obs_date) AS m, CAST(value AS DOUBLE) / 10 AS tmax_c
      FROM valid_weather WHERE measure = 'TMAX'),
s AS (SELECT station_id, m, avg(tmax_c) AS mean_c, stddev_samp(tmax_c) AS std_c FROM t GROUP BY 1, 2)
SELECT t.station_id, t.obs_date, t.tmax_c, s.mean_c, s.std_c, (t.tmax_c - s.mean_c) / s.std_c AS z
FROM t JOIN s ON t.station_id = s.station_id AND t.m = s.m
WHERE s.std_c > 0 AND abs((t.tmax_c - s.mean_c) / s.std_c) > 3.0
"""


def station_gap_days(valid: DataFrame) -> DataFrame:
    """Per station over checked readings: first and last day, days with a
    reading, days without one in between, and the longest run of such days.

    Readings are first reduced to distinct (station, day) pairs; a station
    has at most one row per calendar day of the fixed observation span, so
    ordering a station's days in one window stays bounded however many
    readings arrive."""
    days = valid.select("station_id", "obs_date").distinct()
    w = Window.partitionBy("station_id").orderBy("obs_date")
    gaps = days.withColumn("_gap", F.datediff("obs_date", F.lag("obs_date").over(w)) - 1)
    return gaps.groupBy("station_id").agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("bigint").alias("n_gap_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"))


STATION_GAP_DAYS_SQL = f"""
WITH {VALID_WEATHER_CTE},
d AS (SELECT DISTINCT station_id, obs_date FROM valid_weather),
g AS (SELECT station_id, obs_date,
             date_diff('day', lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date), obs_date) - 1 AS gap
      FROM d)
SELECT station_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS n_days,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS n_gap_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY station_id
"""


def station_yearly_trend(valid: DataFrame) -> DataFrame:
    """Per station over checked TMAX readings: the years covered and the
    least-squares slope of the yearly mean TMAX in degrees Celsius per year
    (null with a single year).  Readings are averaged per (station, year)
    first, so the per-station fit reads one row per year."""
    yearly = (valid.where(F.col("measure") == "TMAX")
              .groupBy("station_id", F.year("obs_date").alias("year"))
              .agg(F.avg(tenths_to_units(F.col("value"))).alias("mean_c")))
    return yearly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope("mean_c", F.col("year").cast("double")).alias("slope_c_per_year"))


STATION_YEARLY_TREND_SQL = f"""
WITH {VALID_WEATHER_CTE},
y AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, avg(CAST(value AS DOUBLE) / 10) AS mean_c
      FROM valid_weather WHERE measure = 'TMAX' GROUP BY 1, 2)
SELECT station_id, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(mean_c, CAST(year AS DOUBLE)) AS slope_c_per_year
FROM y GROUP BY station_id
"""


# Column of the daily table, and what its readings are divided by, per measure.
DAILY_COLUMNS = {"TMAX": ("tmax_c", 10), "TMIN": ("tmin_c", 10), "TAVG": ("tavg_c", 10),
                 "PRCP": ("prcp_mm", 10), "SNOW": ("snow_mm", 1), "SNWD": ("snwd_mm", 1)}


def station_daily_table(valid: DataFrame) -> DataFrame:
    """One row per station and day, each measure in a column of its own in
    Celsius or millimetres.  Of several readings TMIN takes the least, every
    other measure the greatest."""
    v = F.col("value").cast("double")
    columns = []
    for measure, (name, scale) in DAILY_COLUMNS.items():
        extreme = F.min if measure == "TMIN" else F.max
        columns.append((extreme(F.when(F.col("measure") == measure, v)) / scale).alias(name))
    return valid.groupBy("station_id", "obs_date").agg(*columns)


STATION_DAILY_TABLE_SQL = f"""
WITH {VALID_WEATHER_CTE},
v AS (SELECT station_id, obs_date, measure, CAST(value AS DOUBLE) AS value FROM valid_weather)
SELECT station_id, obs_date,
       max(value) FILTER (WHERE measure = 'TMAX') / 10 AS tmax_c,
       min(value) FILTER (WHERE measure = 'TMIN') / 10 AS tmin_c,
       max(value) FILTER (WHERE measure = 'TAVG') / 10 AS tavg_c,
       max(value) FILTER (WHERE measure = 'PRCP') / 10 AS prcp_mm,
       max(value) FILTER (WHERE measure = 'SNOW') AS snow_mm,
       max(value) FILTER (WHERE measure = 'SNWD') AS snwd_mm
FROM v GROUP BY station_id, obs_date
"""
