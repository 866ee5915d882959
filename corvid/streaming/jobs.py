"""Long-running streaming jobs: read raw Parquet files as they land in an
input folder and keep result tables current under an output folder.

Each job keeps its checkpoint (progress and state) in ``out_root/_checkpoint*``
and its results beside it, so stopping and starting the same job with the
same folders resumes without loss or double counting."""

from __future__ import annotations

from pyspark.sql import SparkSession

from corvid.sources.tables import RAW_SCHEMAS
from corvid.streaming import analyses as streams
from corvid.streaming.runner import (parquet_stream, run_appending, run_closing_windows,
                                     run_upserting)

# Upserting jobs: name -> (raw table read, stream builder, result keys).
UPSERTING = {
    "rating-histogram": ("movie_ratings", streams.rating_histogram, ["rating"]),
    "movie-stats": ("movie_ratings", streams.movie_stats, ["movie_id"]),
    "word-count": ("book_lines", streams.word_count, ["word"]),
    "station-extremes": ("station_readings", streams.station_measure_extremes,
                         ["station_id", "measure"]),
    "customer-spend": ("purchase_records", streams.customer_spend, ["customer_id"]),
}

# Appending jobs: name -> (raw table read, {output folder: stream builder}).
APPENDING = {
    "ratings-dedupe": ("movie_ratings", {"ratings": streams.first_arrivals}),
    "ratings-ingest": ("movie_ratings", {"ratings": streams.typed_ratings,
                                         "quarantine": streams.rejected_ratings}),
}

STREAM_JOBS = sorted([*UPSERTING, *APPENDING, "hourly-rating-counts"])


def run_stream_job(spark: SparkSession, name: str, in_folder: str, out_root: str, *,
                   continuous: bool = False, files_per_batch: int | None = None):
    """Start stream job ``name``.  Without ``continuous`` it processes every
    file present now and returns; otherwise it keeps running and the started
    queries are returned."""
    out_root = out_root.rstrip("/")
    if name == "hourly-rating-counts":
        schema = RAW_SCHEMAS["movie_ratings"]
        src = parquet_stream(spark, in_folder, schema, files_per_batch=files_per_batch)
        if continuous:
            return [run_appending(streams.hourly_rating_counts(src), f"{out_root}/closed",
                                  f"{out_root}/_checkpoint", until_done=False)]
        return [run_closing_windows(streams.hourly_rating_counts(src), streams.open_hourly_counts,
                                    out_root, f"{out_root}/_checkpoint")]
    if name in UPSERTING:
        table, build, keys = UPSERTING[name]
        src = parquet_stream(spark, in_folder, RAW_SCHEMAS[table], files_per_batch=files_per_batch)
        return [run_upserting(build(src), keys, f"{out_root}/table", f"{out_root}/_checkpoint",
                              until_done=not continuous)]
    table, outputs = APPENDING[name]
    started = []
    for folder, build in outputs.items():
        src = parquet_stream(spark, in_folder, RAW_SCHEMAS[table], files_per_batch=files_per_batch)
        started.append(run_appending(build(src), f"{out_root}/{folder}",
                                     f"{out_root}/_checkpoint-{folder}", until_done=not continuous))
    return started
