"""Starting, running and reading the streaming analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corvid.session import is_folder
from corvid.sources.snapshots import (append_batch, committed_batches, merge_snapshot,
                                      read_latest_batch, read_snapshot)


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, *,
                   glob: str | None = None, files_per_batch: int | None = None,
                   recursive: bool = False) -> DataFrame:
    """Stream the Parquet files of ``folder`` (only names matching ``glob``;
    with ``recursive`` also those in sub-folders) in order of arrival,
    ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, *,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` of a tables folder, whether it is one file or a
    folder of part files; its schema is read from the Parquet footer."""
    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(table).schema
    if is_folder(spark, table):
        return parquet_stream(spark, table, schema, files_per_batch=files_per_batch)
    return parquet_stream(spark, tables_dir, schema, glob=f"{name}.parquet",
                          files_per_batch=files_per_batch)


def upsert_into(spark: SparkSession, table_root: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that merges each micro-batch of changed
    rows into the keyed snapshot table at ``table_root``; a replayed batch
    changes nothing."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_snapshot(spark, table_root, batch, keys, batch_id)
    return merge


def run_upserting(aggregate: DataFrame, keys: Sequence[str], table_root: str, checkpoint: str,
                  *, until_done: bool = True):
    """Run a streaming aggregate in update mode, upserting changed keys into
    ``table_root`` after each micro-batch.  With ``until_done`` the query
    processes everything available now and stops; otherwise it keeps running
    and the caller owns the returned query."""
    spark = aggregate.sparkSession
    writer = (aggregate.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_into(spark, table_root, keys)))
    return _start(writer, until_done)


def run_appending(stream: DataFrame, out_dir: str, checkpoint: str, *, until_done: bool = True):
    """Run a stream that appends rows to Parquet files in ``out_dir`` through
    the exactly-once file sink."""
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return _start(writer, until_done)


def _start(writer, until_done: bool):
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_result(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """The newest snapshot of an upserted result table (empty before the
    first micro-batch)."""
    return read_snapshot(spark, table_root, schema)


def run_closing_windows(windows: DataFrame, open_windows, out_root: str, checkpoint: str) -> DataFrame:
    """Run a watermarked window aggregate in append mode, so each window is
    written once, when the watermark passes its end; then, at the end of the
    input processed now, emit the windows still open.  Those are the ones in
    the stream's own state, which ``open_windows`` turns from (key, value)
    rows into rows like those of ``windows``; the input is not read again.

    Closed windows accumulate in ``out_root/closed`` (exactly-once file sink).
    Each end-of-input emission is written once under ``out_root/open``,
    numbered after the last micro-batch; the newest one is current.  Returns
    the closed windows and the current open ones, which together hold every
    window once."""
    spark = windows.sparkSession
    query = run_appending(windows, f"{out_root}/closed", checkpoint)
    progress = query.lastProgress or {}
    closed = spark.read.schema(windows.schema).parquet(f"{out_root}/closed")
    open_root = f"{out_root}/open"
    # A run that processed input numbers its emission after its last
    # micro-batch; a run without new input reuses the newest emission.
    number = int(progress["batchId"]) + 1 if progress else None
    if number is not None or not committed_batches(spark, open_root):
        state = spark.read.format("statestore").load(checkpoint)
        append_batch(open_windows(state), open_root, 0 if number is None else number)
    return closed.unionByName(read_latest_batch(spark, open_root, windows.schema))
