"""A uniform shuffle into shards of exact size.

Rows lie in blocks.  How many rows each block sends to each shard is drawn
first, as the matrix that a uniform permutation of all rows would give: row
sums are the block sizes, column sums the exact shard sizes, entries
hypergeometric.  Every block then permutes its rows and deals them out by its
line of the matrix.  The rows are exchanged, and every shard permutes what it
got: in cells that a task can hold, drawn by a second key and counted
beforehand, so that a cell knows its first slot.
"""

from __future__ import annotations

import json
import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.sources.staging import stage
from corvid.sources.tables import load_table

# Rows that one task should permute at most.  Tables that would give few
# blocks that way get up to MOST_SMALL_BLOCKS smaller ones, to be done sooner.
TASK_ROWS = 4_000_000
SMALL_BLOCK_ROWS = 10_000
MOST_SMALL_BLOCKS = 512


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from good + bad items are good.

    Inverts the distribution outwards from its mode, so the work grows with
    the standard deviation and counts of any size are fine."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    up = down = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - up
    above, below = mode, mode
    while left > 0 and (above < high or below > low):
        if above < high:
            up *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            left -= up
            if left <= 0:
                return above
        if below > low:
            down *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            left -= down
            if left <= 0:
                return below
    return mode


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard under a uniform permutation."""
    rng, room, matrix = random.Random(seed), list(shards), []
    for size in blocks:
        line, rest, free = [], size, sum(room)
        for k, space in enumerate(room):
            free -= space
            n = hypergeometric(rng, space, free, rest) if rest else 0
            line.append(n)
            rest -= n
            room[k] -= n
        matrix.append(line)
    return matrix


def even_parts(total: int, parts: int) -> list[int]:
    """``total`` cut into ``parts`` sizes at most one apart."""
    return [total * (k + 1) // parts - total * k // parts for k in range(parts)]


def _keyed(packed: DataFrame, seed: int) -> DataFrame:
    """``packed`` rows with two random-looking keys each, hashed from all they hold."""
    fields = [F.col(f"row.`{c}`") for c in packed.schema["row"].dataType.names]
    others = [c for c in packed.columns if c != "row"]
    return packed.select("row", *[F.xxhash64(F.lit(seed + k), *fields, *others).alias(key)
                                  for k, key in enumerate(("first", "second"))])


def shard_rows(rows: DataFrame, shards: int = 8, seed: int = 7, shard_col: str = "shard",
               slot_col: str = "slot", task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` with a shard (0 .. shards - 1) and a gapless slot within it.

    Shard sizes are at most one row apart, and every assignment of rows to
    slots is equally likely.  The result depends on the rows and the seed, not
    on settings of the cluster.  Equal rows are interchangeable; if more of
    them than a task should hold (``task_rows``) share a block, rows are dealt
    by their order in ``rows`` too.  Nulls are values like any other; an empty
    table gives an empty result.  ``shard_col`` and ``slot_col`` replace
    columns of the same names."""
    names = [c for c in rows.columns if c not in (shard_col, slot_col)]
    total = rows.count()
    n_blocks = max(-(-total // task_rows), min(MOST_SMALL_BLOCKS, -(-total // SMALL_BLOCK_ROWS)), 1)
    block = F.pmod(F.shiftright("first", 20), F.lit(n_blocks)).cast("int").alias("block")

    def block_sizes(keyed: DataFrame) -> dict[int, int]:
        return dict(map(tuple, keyed.groupBy(block).agg(F.count(F.lit(1))).collect()))

    packed = rows.select(F.struct(*[f"`{c}`" for c in names]).alias("row"))
    keyed = _keyed(packed, seed)
    sizes = block_sizes(keyed)
    if max(sizes.values(), default=0) > 2 * task_rows:
        # Only equal rows can crowd a block.  Their order is written down, so
        # that a task that runs again finds the same one.
        keyed = _keyed(stage(packed.withColumn("order", F.monotonically_increasing_id()), "ordered"), seed)
        sizes = block_sizes(keyed)

    matrix = communication_matrix([sizes.get(b, 0) for b in range(n_blocks)],
                                  even_parts(total, shards), seed)
    # Blocks x shards numbers: a few bytes for every hundred thousand rows.
    lines = F.from_json(F.lit(json.dumps([{"block": b, "ends": list(accumulate(line))}
                                          for b, line in enumerate(matrix)])),
                        "array<struct<block int, ends array<bigint>>>")
    dealt = rows.sparkSession.range(1).select(F.inline(lines))
    per_shard = -(-n_blocks // shards)

    def placed(keyed: DataFrame) -> DataFrame:
        """Every row with its shard, and a cell of it drawn by the second key."""
        in_block = Window.partitionBy("block").orderBy("first", "second")
        return (keyed.select("*", block).withColumn("rank", F.row_number().over(in_block))
                .join(F.broadcast(dealt), "block")
                .withColumn("to", F.size(F.filter("ends", lambda e: e < F.col("rank"))))
                .withColumn("cell", F.pmod(F.shiftright("second", 20), F.lit(per_shard)).cast("int"))
                .drop("block", "ends", "rank"))

    # Cells are counted from the keys alone, so this shuffles no rows.
    filled = placed(keyed.select("first", "second")).groupBy("to", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("to").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(filled.select("to", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")),
                    "cell-offsets")
    in_cell = Window.partitionBy("to", "cell").orderBy("second", "first")
    return (placed(keyed).withColumn("rank", F.row_number().over(in_cell))
            .join(F.broadcast(offsets), ["to", "cell"])
            .select("row.*", F.col("to").alias(shard_col), (F.col("before") + F.col("rank") - 1).alias(slot_col)))


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = load_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shard_rows(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                                   "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
