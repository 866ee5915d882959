"""The tree of shared conversation beginnings, and what sharing them saves.

Conversations that start with the same turns share a path from the root; every
distinct beginning is a node.  Totals over subtrees are found by time-forward
processing: nodes are sorted from the deepest level up, and each sends its
totals to its parent through a priority queue, ordered by when the parent's
turn comes.

No step needs a whole conversation, node or subtree in one place:

- Turns are cut into ranges of (conversation, turn), so one of any length
  spreads.  A beginning is named by two hashes that add up along its turns, so
  a range needs only one row about the turns before it.
- Successive nodes of the same conversations form a run, which is one element
  of the sort.  There are at most two runs per conversation.
- Runs shared by very many conversations are few.  They are set aside; what
  hangs below them falls apart into small shards that are processed side by
  side.  The totals of shard roots then go through the runs set aside.
"""

from __future__ import annotations

import hashlib
import heapq
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.texts import running_sum
from corvid.session import scratch_path
from corvid.sources.staging import stage

FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Conversations below a shard root; more where the runs above all shards would
# else pass MOST_SHARED.
SHARD_CONVERSATIONS = 100
MOST_SHARED = 100_000
# Messages that a queue keeps in memory.
QUEUE_MESSAGES = 1_000_000
# Ids that are joined into one text before they are hashed.
JOINED_IDS = 4096
# Depths of one run that a join keeps together.
DEPTHS = 1 << 16

NO_IDS = hashlib.sha256().hexdigest()
SUMS = "depth bigint, through bigint, a bigint, b bigint, up_a bigint, up_b bigint"


def _extended(before: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Sums over turns that follow others with sums ``before``: depth, bytes,
    both names, and both names without the last turn."""
    one, shift = np.uint64(1), [np.uint64(pow(f, int(before[0]), 1 << 64)) for f in FACTORS]
    return before[[0, 1, 2, 3, 2, 3], None] + sums * np.array([one, one, *shift, *shift])[:, None]


def _powers(factor: int, n: int) -> np.ndarray:
    table = np.full(n, factor % (1 << 64), dtype=np.uint64)
    table[:1] = 1
    return np.cumprod(table, dtype=np.uint64)


def _range_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of every turn over the turns of its conversation in this range.
    Rows come in order: part, conv, two turn hashes, bytes."""
    held, before, row = None, np.zeros(6, np.uint64), 0
    for batch in batches:
        n, conv = batch.num_rows, batch.column(1)
        if not n:
            continue
        fresh = np.ones(n, dtype=bool)
        fresh[1:] = pc.not_equal(conv[1:], conv[:-1]).to_numpy(zero_copy_only=False)
        start = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        size = running_sum(batch.column(4).to_numpy().astype(np.uint64))
        names, ups = [], []
        for k, factor in enumerate(FACTORS):
            turn = batch.column(2 + k).to_numpy().view(np.uint64)
            total = running_sum(turn * _powers(factor, n))
            down = _powers(pow(factor, -1, 1 << 64), n)[start]
            names.append((total[1:] - total[start]) * down)
            ups.append((total[:-1] - total[start]) * down)
        sums = np.stack([(np.arange(n) - start + 1).astype(np.uint64), size[1:] - size[start], *names, *ups])
        if held is not None and conv[0].as_py() == held:
            goes_on = start == 0
            sums[:, goes_on] = _extended(before, sums[:, goes_on])
        held, before = conv[n - 1].as_py(), sums[:, -1]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.arange(row, row + n)), conv, batch.column(4),
             *(pa.array(s.view(np.int64)) for s in sums)],
            ["part", "row", "conv", "bytes", *(c.split()[0] for c in SUMS.split(", "))])
        row += n


def conversation_prefixes(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                          text: str = "text") -> DataFrame:
    """A row per turn: conv; depth, counted from 1; the names (a, b) of the
    beginning that ends with it and (up_a, up_b) of the one before; bytes of its
    text, and of all texts up to it (through)."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    # Written first, since Spark samples its input to find the ranges.
    rows = stage(turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"), said[0].alias("role"),
        F.xxhash64(F.lit(1), *said).alias("hash_a"), F.xxhash64(F.lit(2), *said).alias("hash_b"),
        F.octet_length(said[1]).cast("bigint").alias("bytes"),
        # Parts equal turns, which may be many.
        F.monotonically_increasing_id().alias("copy")), "turn-hashes")
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), *map(F.col, ("role", "hash_a", "hash_b", "copy"))]
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = turns.schema[conv].dataType.simpleString()
    local = stage(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                  .select(F.spark_partition_id().alias("part"), "conv", "hash_a", "hash_b", "bytes")
                  .mapInArrow(_range_sums, f"part int, row bigint, conv {kind}, bytes bigint, {SUMS}"), "range-sums")

    # One row per range; what a range has to add to its first conversation.
    edges = local.groupBy("part").agg(F.min_by("conv", "row"), F.max_by(
        F.struct("conv", "depth", "through", "a", "b", "up_a", "up_b"), "row")).orderBy("part").collect()
    before, held, sums = {}, None, None
    for part, first, last in edges:
        own = np.array(last[1:], np.int64).view(np.uint64)
        if held is not None and first == held:
            before[part] = (first, sums)
            if last[0] == held:
                own = _extended(sums, own[:, None])[:, 0]
        held, sums = last[0], own
    if not before:
        return local.drop("part", "row")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, ids = batch.column(0).to_numpy(), batch.column(2)
            found = np.stack([c.to_numpy().view(np.uint64) for c in batch.columns[4:]])
            for p in np.unique(part):
                first, earlier = before[int(p)]
                mine = (part == p) & pc.equal(ids, pa.scalar(first, ids.type)).to_numpy(zero_copy_only=False)
                found[:, mine] = _extended(earlier, found[:, mine])
            yield pa.RecordBatch.from_arrays([ids, batch.column(3), *(pa.array(s.view(np.int64)) for s in found)],
                                             ["conv", "bytes", *batch.schema.names[4:]])

    follows = F.col("part").isin(list(before))
    return local.where(~follows).drop("part", "row").unionByName(
        local.where(follows).mapInArrow(extend, f"conv {kind}, bytes bigint, {SUMS}"))


class MessageQueue:
    """A priority queue of integer tuples that keeps ``most`` in memory.  When
    full, it writes the later half to ``folder`` as a sorted run.

    The folder is shared, like that of every other intermediate result."""

    def __init__(self, folder: str, most: int = QUEUE_MESSAGES):
        self.folder, self.most = folder, most
        # (message, a number that settles ties, the run it was read from)
        self.held: list[tuple] = []
        self.ties, self.runs = count(), 0

    def push(self, message: tuple) -> None:
        heapq.heappush(self.held, (message, next(self.ties), None))
        # Every run on disk is in memory with its next message.
        if len(self.held) - self.runs > self.most:
            self._spill()

    def _spill(self) -> None:
        own = sorted(entry for entry in self.held if not entry[2])
        written = [message for message, _, _ in own[self.most // 2:]]
        self.held = own[:self.most // 2] + [entry for entry in self.held if entry[2]]
        heapq.heapify(self.held)
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder, recursive=True)
        path = posixpath.join(folder, uuid.uuid4().hex)
        with store.open_output_stream(path, compression=None) as out:
            out.write(np.array(written, np.int64).tobytes())
        self.runs += 1
        self._advance(self._read(store, path, len(written[0])))

    @staticmethod
    def _read(store: fs.FileSystem, path: str, width: int) -> Iterator[tuple]:
        with store.open_input_stream(path, compression=None) as source:
            while data := source.read(width * 8 * 4096):
                yield from map(tuple, np.frombuffer(data, np.int64).reshape(-1, width).tolist())
        store.delete_file(path)

    def _advance(self, run: Iterator[tuple]) -> None:
        if (message := next(run, None)) is None:
            self.runs -= 1
        else:
            heapq.heappush(self.held, (message, next(self.ties), run))

    def pop(self, key: tuple) -> Iterator[tuple]:
        """All messages that start with ``key``, if it is the least one left."""
        while self.held and self.held[0][0][:len(key)] == key:
            message, _, run = heapq.heappop(self.held)
            if run:
                self._advance(run)
            yield message


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


RUN = ["conv", "n_convs", "through", "top", "bottom", "a", "b", "up_a", "up_b", "saved"]
GIVEN = ["given_children", "given_leaves", "given_below"]


def _subtree_totals(runs: DataFrame, spill: str, most: int) -> DataFrame:
    """Adds the children of every run, and the leaves and saved bytes below it.

    A partition holds whole shards and takes the deepest runs first.  GIVEN
    columns hold what shards further down have handed up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = MessageQueue(spill, most)
        for batch in batches:
            found = []
            for top, bottom, a, b, up_a, up_b, saved, is_root, children, leaves, below in zip(
                    *(c.to_pylist() for c in batch.columns[3:])):
                for *_, more_leaves, more_saved in queue.pop((-bottom, a, b)):
                    children, leaves, below = children + 1, leaves + more_leaves, below + more_saved
                leaves = leaves or 1
                found.append((children, leaves, below))
                if not is_root:
                    queue.push((1 - top, up_a, up_b, leaves, below + saved))
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(RUN)], *(pa.array(c) for c in zip(*found))],
                                                 RUN + ["children", "leaves", "below"])

    kind = runs.schema["conv"].dataType.simpleString()
    return (runs.sortWithinPartitions(F.desc("bottom"), "a", "b").select(*RUN, "is_root", *GIVEN)
            .mapInArrow(run, f"conv {kind}, " + ", ".join(
                f"{c} bigint" for c in RUN[1:] + ["children", "leaves", "below"])))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the values of ``conv`` per (a, b), rising and joined by commas.

    Ranges of the sorted ids are joined into pieces side by side; only the
    pieces come together to be hashed in order."""
    piece = pa.schema([("part", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("row", pa.int64()),
                       ("ids", pa.string())])
    digest = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((*key, ",".join(row[3] for row in some)) for key, rows in groupby(_rows(batches), itemgetter(0, 1, 2))
                  for some in batched(rows, JOINED_IDS))
        yield from _batches(((part, a, b, n, ids) for n, (part, a, b, ids) in enumerate(pieces)), piece, 256)

    def sha256(rows: Iterable[tuple]) -> str:
        state, comma = hashlib.sha256(), b""
        for _, _, ids in rows:
            state.update(comma + ids.encode())
            comma = b","
        return state.hexdigest()

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((*key, sha256(rows)) for key, rows in groupby(_rows(batches), itemgetter(0, 1))),
                            digest, 4096)

    ranges = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["a", "b", "conv"]
    return (ends.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
            .select(F.spark_partition_id().alias("part"), "a", "b", F.col("conv").cast("string"))
            .mapInArrow(join, "part int, a bigint, b bigint, row bigint, ids string")
            .repartition("a", "b").sortWithinPartitions("a", "b", "part", "row").select("a", "b", "ids")
            .mapInArrow(hash_pieces, "a bigint, b bigint, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text",
                shard_conversations: int = SHARD_CONVERSATIONS, queue_messages: int = QUEUE_MESSAGES) -> DataFrame:
    """The tree of all conversation beginnings, a row per node.

    A node is a distinct sequence of first turns; its members are the
    conversations that start with it, and the root is the empty beginning.
    Returns ``conv`` (its least member) and depth, which together name a node;
    parent_``conv``; n_convs (members); n_children; n_leaves (nodes without
    children in the subtree, itself included); saved_tokens (over the subtree,
    the bytes of each node's last text times its members but one: what a prefix
    cache spares); and ends_sha256 (SHA-256 of the ids of conversations that
    end here, rising and joined by commas).

    A null turn number comes first; turns of equal number are ordered by role,
    then by a hash.  Repeated rows are turns of their own.  A null role or text
    is empty; rows without a conversation are left out.  ``conversations`` may
    list all conversations by ``conv``, so that those without turns count at
    the root.  No conversations at all give no rows."""
    spark = turns.sparkSession
    prefixes = stage(conversation_prefixes(turns, conv, turn, role, text), "prefixes")
    zero = F.lit(0).cast("bigint")
    ends = (prefixes.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
            .select("conv", "last.a", "last.b"))
    if conversations is not None:
        listed = conversations.select(F.col(conv).alias("conv")).where(F.col("conv").isNotNull()).distinct()
        ends = listed.join(ends, "conv", "full").select("conv", *(F.coalesce(c, zero).alias(c) for c in "ab"))
    ends = stage(ends, "conversation-ends")
    root = ends.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    details = ["depth", "up_a", "up_b", "through", "bytes"]
    nodes = stage(prefixes.groupBy("a", "b").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), *(F.max(c).alias(c) for c in details))
        .unionByName(root.withColumns({c: zero for c in ["a", "b", *details]})), "nodes")

    # Members of nodes on one path are nested, so their number and the least one tell them apart.
    earlier = F.min(F.col("through") - F.col("bytes"))
    runs = stage(nodes.groupBy("conv", "n_convs").agg(
        F.min(F.struct("depth", "a", "b", "up_a", "up_b")).alias("first"), F.max(F.struct("depth", "a", "b")).alias("last"),
        F.max("through").alias("through"), ((F.col("n_convs") - 1) * (F.max("through") - earlier)).alias("saved"))
        .select("conv", "n_convs", "through", "saved", F.col("first.depth").alias("top"), "first.up_a", "first.up_b",
                F.col("first.a").alias("top_a"), F.col("first.b").alias("top_b"),
                F.col("last.depth").alias("bottom"), "last.a", "last.b"), "runs")
    # Every turn belongs to one node, so at most MOST_SHARED runs and the root's pass this limit.
    is_shared = (F.col("n_convs") > max(shard_conversations, prefixes.count() // MOST_SHARED)) | (F.col("top") == 0)
    shared = stage(runs.where(is_shared), "shared-runs")
    under = F.broadcast(shared.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("far")))
    tops = F.broadcast(shared.select(F.col("top_a").alias("a"), F.col("top_b").alias("b")))
    # Where each conversation leaves the shared runs, if it does.
    entries = (prefixes.join(under, ["up_a", "up_b"]).join(tops, ["a", "b"], "left_anti")
               .select("conv", F.col("a").alias("shard_a"), F.col("b").alias("shard_b"), F.col("depth").alias("entry")))
    spill = scratch_path(spark, "messages")
    lower = stage(_subtree_totals(
        runs.where(~is_shared).join(entries, "conv").repartition("shard_a", "shard_b")
        .withColumns({"is_root": F.col("top") == F.col("entry"), **{c: zero for c in GIVEN}}),
        spill, queue_messages), "shard-totals")
    handed = (lower.join(under, ["up_a", "up_b"]).groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
              .agg(*(F.sum(c).alias(name) for c, name in zip(
                  (F.lit(1), F.col("leaves"), F.col("below") + F.col("saved")), GIVEN))))
    upper = _subtree_totals(
        shared.join(handed, ["a", "b"], "left").repartition(1)
        .withColumns({"is_root": F.col("top") == 0, **{c: F.coalesce(c, zero) for c in GIVEN}}), spill, queue_messages)
    totals = stage(lower.unionByName(upper), "run-totals")

    # Parents of very many runs are all shared and come by broadcast; the others
    # are joined by name, where a run that has found its parent matches nothing.
    found = F.col("far").isNotNull()
    near = totals.select(F.col("a").alias("_a"), F.col("b").alias("_b"), F.lit(False).alias("_found"),
                         F.col("conv").alias("near"))
    named = (totals.join(under, ["up_a", "up_b"], "left")
             .withColumns({"_a": F.when(found, F.col("a")).otherwise(F.col("up_a")),
                           "_b": F.when(found, F.col("b")).otherwise(F.col("up_b")), "_found": found})
             .join(near, ["_a", "_b", "_found"], "left")
             .join(id_digests(ends), ["a", "b"], "left")
             .select("conv", "n_convs", F.col("through").alias("end"), "top", "bottom", "children", "leaves", "below",
                     "ends_sha256", F.coalesce("far", "near").alias("parent"),
                     # Parts the nodes of a very long run.
                     F.explode(F.sequence(F.floor(F.col("top") / DEPTHS), F.floor(F.col("bottom") / DEPTHS))).alias("part")))
    at_end, depth = F.col("depth") == F.col("bottom"), F.col("depth")
    saved = F.col("below") + (F.col("n_convs") - 1) * (F.col("end") - F.col("through") + F.col("bytes"))
    return (nodes.withColumn("part", F.floor(depth / DEPTHS)).join(named, ["conv", "n_convs", "part"])
            .select(F.col("conv").alias(conv), "depth",
                    F.when(depth > F.col("top"), F.col("conv")).when(depth > 0, F.col("parent")).alias(f"parent_{conv}"),
                    "n_convs", F.when(at_end, F.col("children")).otherwise(1).alias("n_children"),
                    F.col("leaves").alias("n_leaves"), saved.alias("saved_tokens"),
                    F.when(at_end, F.coalesce("ends_sha256", F.lit(NO_IDS))).otherwise(NO_IDS).alias("ends_sha256")))
