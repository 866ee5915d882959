"""Keyed tables updated by merging batches into them, and append-only
histories, on plain Parquet.

Plain Parquet has no MERGE, so a keyed table is a folder of numbered
snapshots, each split into parts by a hash of the key.  Merging a batch reads
the parts that its keys fall into, replaces the rows with those keys, adds the
new ones, and writes these parts alone as the next snapshot; the current table
is the newest copy of every part.  A snapshot's name also records the batch,
so batches may arrive in any order and each is applied once.  A history is a
folder of numbered batches, each holding the rows that batch added.

Every write goes to a folder of its own (``v=<number>.<batch>.<attempt>`` or
``batch=<number>.<attempt>``) and counts only once Spark's ``_SUCCESS``
marker is in it, so a stopped write is never read.  A number that is already
complete is not written again: applying the same batch twice is a no-op, and
nothing an earlier run wrote is ever replaced or removed.  Older snapshots
are kept as the table's history.

How many parts a table has is chosen when it is first written, and stored with
it as an empty folder ``parts=<number>``, since a key must always fall into
the same part.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from corvid.operators.spreading import spread
from corvid.sources.staging import stage

# Parts of a new keyed table unless its creator asks for another number.  Parts
# of about a gigabyte suit most tables: small batches then rewrite little.
KEY_PARTS = 16

_PART = "key_part"
_VERSION = "v="
_BATCH = "batch="
_PARTS = "parts="
_WIDTH = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _committed(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """Number -> folder of the complete writes under ``root`` (the first
    complete attempt by name when a number has several)."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return {}
    jvm = spark.sparkContext._jvm
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(path), key=lambda st: st.getPath().getName()):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        number = int(name[len(prefix):].split(".", 1)[0])
        found.setdefault(number, f"{root.rstrip('/')}/{name}")
    return found


def _new_attempt(root: str, prefix: str, number: int, note: str = "") -> str:
    return f"{root.rstrip('/')}/{prefix}{number:0{_WIDTH}d}.{note}{uuid.uuid4().hex}"


def stored_parts(spark: SparkSession, root: str, wanted: int = KEY_PARTS) -> int:
    """The number of parts of the table at ``root``; a new one gets ``wanted``."""
    fs, path = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    stored = [int(name[len(_PARTS):]) for name in names if name.startswith(_PARTS)]
    if not stored:
        fs.mkdirs(_fs(spark, f"{root.rstrip('/')}/{_PARTS}{wanted}")[1])
    return min(stored, default=wanted)


def _part_of(keys: Sequence[str], n_parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_parts)).cast("int")


def _parts_holding(rows: DataFrame, keys: Sequence[str], n_parts: int) -> list[int]:
    return sorted(row[0] for row in rows.select(_part_of(keys, n_parts)).distinct().collect())


# --- keyed snapshots ------------------------------------------------------------

def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of complete snapshots under ``root``, ascending."""
    return sorted(_committed(spark, root, _VERSION))


def applied_batches(spark: SparkSession, root: str) -> set[int]:
    """Batches merged into the keyed table at ``root`` so far."""
    folders = _committed(spark, root, _VERSION).values()
    return {int(folder.rsplit("/", 1)[1].split(".")[1]) for folder in folders}


def _newest_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Part name -> folder of its newest complete copy."""
    found: dict[str, str] = {}
    versions = _committed(spark, root, _VERSION)
    n_parts = stored_parts(spark, root) if versions else 0
    for _, folder in sorted(versions.items(), reverse=True):
        if len(found) == n_parts:
            break
        fs, path = _fs(spark, folder)
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(f"{_PART}="):
                found.setdefault(name, f"{folder}/{name}")
    return found


def read_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The current keyed table at ``root``.  While it holds no row there is
    nothing to read a schema from: the result is then empty with ``schema``,
    or ``None`` without one."""
    folders = sorted(_newest_parts(spark, root).values())
    if not folders:
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*folders)


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_snapshot(spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str],
                   batch_id: int, key_parts: int = KEY_PARTS,
                   combine: Callable[[DataFrame], DataFrame] | None = None) -> bool:
    """Upsert ``updates`` (one row per key) as batch ``batch_id`` into the keyed
    table at ``root``, rewriting only the parts that hold its keys; keys match
    null-safely, so a null key is a key.  A new table is split into
    ``key_parts``.  Returns False, writing nothing, when
    that batch has been merged before.

    With ``combine`` the updates do not replace rows: it makes one row per key of
    the stored rows and the updates together.  These may then repeat keys, and
    are read several times, so they should be stored."""
    if batch_id in applied_batches(spark, root):
        return False
    n_parts = stored_parts(spark, root, key_parts)
    parts = _newest_parts(spark, root)
    merged = updates
    if parts:
        changed = updates if combine else stage(updates, "changed-rows")
        touched = {f"{_PART}={n}" for n in _parts_holding(changed, keys, n_parts)}
        stored = [folder for name, folder in sorted(parts.items()) if name in touched]
        merged = changed
        if stored:
            base = spark.read.schema(updates.schema).parquet(*stored)
            if not combine:
                changed_keys = changed.select(*keys)
                base = base.join(changed_keys, _key_match(base, changed_keys, keys), "left_anti")
            merged = base.unionByName(changed)
    if combine:
        merged = combine(merged)
    number = max(committed_versions(spark, root), default=-1) + 1
    # Rebalancing gives every part few files, and splits parts that are large.
    (merged.withColumn(_PART, _part_of(keys, n_parts)).hint("rebalance", _PART).write.mode("errorifexists")
     .partitionBy(_PART).parquet(_new_attempt(root, _VERSION, number, f"{batch_id}.")))
    return True


# --- append-only history -----------------------------------------------------------
# Rows that are only ever added (for example every distinct valid rating seen)
# are kept as one folder per batch, so each batch costs what it adds, not the
# size of the history.

def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch numbers whose folder is complete, ascending."""
    return sorted(_committed(spark, root, _BATCH))


def append_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Add ``df`` as batch ``batch_id`` of the history at ``root``; returns
    False, writing nothing, when that batch is already complete."""
    spark = df.sparkSession
    if batch_id in _committed(spark, root, _BATCH):
        return False
    df.write.mode("errorifexists").parquet(_new_attempt(root, _BATCH, batch_id))
    return True


def read_history(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame | None:
    """All complete batches (older than ``before`` when given), or ``None``."""
    committed = _committed(spark, root, _BATCH)
    paths = [committed[b] for b in sorted(committed) if before is None or b < before]
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths)


def read_latest_batch(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The newest complete batch alone, or ``None``."""
    committed = _committed(spark, root, _BATCH)
    if not committed:
        return None
    return spark.read.schema(schema).parquet(committed[max(committed)])


# --- history by key ----------------------------------------------------------------
# Where later batches look up the rows of their own keys, every batch of the
# history is split into parts by key, and only the parts in question are read.

def _rows_of(batches: Sequence[str], batch: DataFrame, root: str, parts: Sequence[int] | None = None) -> DataFrame:
    """Rows of some batches of the history at ``root``, or of some parts of them."""
    if not batches:
        return batch.sparkSession.createDataFrame([], batch.schema)
    schema = StructType(batch.schema.fields + [StructField(_PART, IntegerType())])
    rows = batch.sparkSession.read.option("basePath", root).schema(schema).parquet(*sorted(batches))
    return (rows if parts is None else rows.where(F.col(_PART).isin(parts))).select(*batch.columns)


def append_unseen(batch: DataFrame, root: str, keys: Sequence[str], batch_id: int,
                  key_parts: int = KEY_PARTS) -> DataFrame:
    """Add the distinct rows of ``batch`` that the history at ``root`` lacks, as
    batch ``batch_id``, and return them.

    ``batch`` is read several times, so it should be stored.  Only parts of the
    history that its keys fall into are read.  A batch that is already complete
    is not written again."""
    spark = batch.sparkSession
    n_parts = stored_parts(spark, root, key_parts)
    done = _committed(spark, root, _BATCH)
    if batch_id not in done:
        known = _rows_of(list(done.values()), batch, root, _parts_holding(batch, keys, n_parts))
        both = batch.withColumn("_known", F.lit(False)).unionByName(known.withColumn("_known", F.lit(True)))
        # Equal rows meet in one pass, in as many tasks as the rows need.
        fresh = (spread(both, batch.count() + known.count(), *batch.columns).groupBy(*batch.columns)
                 .agg(F.max("_known").alias("_known")).where(~F.col("_known")).drop("_known"))
        (fresh.withColumn(_PART, _part_of(keys, n_parts)).hint("rebalance", _PART).write.mode("errorifexists")
         .partitionBy(_PART).parquet(_new_attempt(root, _BATCH, batch_id)))
    return _rows_of([_committed(spark, root, _BATCH)[batch_id]], batch, root)


def append_new_rows(batch: DataFrame, root: str, keys: Sequence[str], batch_id: int,
                    key_parts: int = KEY_PARTS) -> DataFrame:
    """``append_unseen``, but returns all rows of the history with the keys of
    ``batch``."""
    append_unseen(batch, root, keys, batch_id, key_parts)
    spark = batch.sparkSession
    touched = _parts_holding(batch, keys, stored_parts(spark, root, key_parts))
    history = _rows_of(list(_committed(spark, root, _BATCH).values()), batch, root, touched)
    return history.join(batch.select(*keys).distinct(), list(keys), "left_semi")
