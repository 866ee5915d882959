"""Exact repeated passages: every byte covered by a string of ``length`` bytes
that also starts elsewhere in the corpus.

Finding candidates.  Each window of ``length`` bytes is named after the least
hash among its pieces of a fixed length.  Equal windows have equal names at equal
offsets, so windows can only match under the same name.  Neighbouring windows
share their name, so a text falls into a few contexts: the bytes under the
windows of one name.  Equal contexts repeat in all their windows, whatever the
number of copies; only where one name has different contexts do bytes need to
be compared, one copy of each.  A name with very many contexts (a passage that
countless documents embed) is taken apart first, by naming its windows anew
after longer pieces; pieces as long as the window leave nothing to compare.

Comparing them.  Contexts are gathered by name, their run-length compressed
Burrows-Wheeler transform is built, and for the first and last row of each run
the position and its match with the row beyond the run are kept.  Inside a run
a match is one byte shorter at each next position, so streaming through the
text from sample to sample gives the matching statistics of every position;
matches of ``length`` bytes or more are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import Texts, span_hashes, text_blocks
from corvid.sources.staging import stage
from corvid.sources.tables import load_table

# Lengths of the pieces that name a window, as shares of the window.
PIECES = (0.16, 0.92, 1.0)
# Context bytes indexed by one task at a time.
INDEX_BYTES = 1 << 20
# Different contexts under one name up to which they are indexed together.
CROWDED = 1000
_PLACE = np.uint64((1 << 24) - 1)


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every position that has as many."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    return span_hashes(data, np.arange(n), np.arange(size, size + n))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def contexts(block: Texts, length: int, piece: int) -> tuple[np.ndarray, ...]:
    """Text number, name, content hash, first and last window start (in the
    text) of every context."""
    starts_of = block.offsets
    pieces = rolling_hashes(block.data, piece)
    if len(block.data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    place = np.arange(len(pieces), dtype=np.uint64)
    least = sliding_least((pieces & ~_PLACE) | (place & _PLACE), length - piece + 1)
    window = np.arange(len(least))
    owner = np.repeat(np.arange(len(block)), np.diff(starts_of))[:len(least)]
    good = window + length <= starts_of[owner + 1]
    window, owner, least = window[good], owner[good], least[good]
    anchor = window + (((least & _PLACE) - window.astype(np.uint64)) & _PLACE).astype(np.int64)
    new = np.ones(len(window), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(window)) - 1
    lo, hi = window[first], window[last] if len(first) else window[:0]
    owner, anchor = owner[first], anchor[first]
    return (owner, pieces[anchor], span_hashes(block.data, lo, hi + length),
            lo - starts_of[owner], hi - starts_of[owner])


class RunIndex:
    """Run-length compressed Burrows-Wheeler transform of several strings with
    samples at both ends of every run."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        n = len(self.data)
        self.bounds = np.cumsum([0] + [len(s) for s in strings])
        sizes = np.diff(self.bounds)
        self.end = np.repeat(self.bounds[1:], sizes)
        # Ranks of the first 8, 16, 32, ... bytes; past a string's end is 0.
        padded = np.append(self.data.astype(np.uint64) + np.uint64(1), np.zeros(8, np.uint64))
        rank = np.zeros(n, dtype=np.uint64)
        position = np.arange(n)
        for k in range(7):
            rank = rank * np.uint64(257) + np.where(position + k < self.end, padded[k:k + n], np.uint64(0))
        self.steps = [(7, self._ranked(rank))]
        longest = int(sizes.max()) if n else 0
        while self.steps[-1][0] < longest:
            step, rank = self.steps[-1]
            ahead = np.where(position + step < self.end, rank[np.minimum(position + step, n - 1)], 0)
            self.steps.append((step * 2, self._ranked((rank.astype(np.uint64) << np.uint64(32))
                                                      | ahead.astype(np.uint64))))
        # Equal suffixes of different strings are ordered by string.
        rows = np.argsort(self.steps[-1][1], kind="stable")
        before = np.where(np.isin(rows, self.bounds[:-1]), -1 - np.arange(n), self.data[rows - 1].astype(np.int64))
        change = np.flatnonzero(before[1:] != before[:-1]) + 1
        self.runs = len(change) + 1
        heads, tails = change, change - 1
        self.samples = [self._samples(rows[heads], rows[heads - 1], rows[:1]),
                        self._samples(rows[tails], rows[tails + 1], rows[-1:])]

    @staticmethod
    def _ranked(values: np.ndarray) -> np.ndarray:
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        rank = np.empty(len(values), dtype=np.uint32)
        rank[order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1])[:len(values)])
        return rank

    def _samples(self, here: np.ndarray, there: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in text order with their match lengths; ``edge`` has no neighbour."""
        size = np.zeros(len(here), dtype=np.int64)
        for step, rank in reversed(self.steps):
            a, b = here + size, there + size
            inside = (a + step <= self.end[here]) & (b + step <= self.end[there])
            same = inside & (rank[np.where(inside, a, 0)] == rank[np.where(inside, b, 0)])
            size += same * step
        for _ in range(6):
            a, b = here + size, there + size
            inside = (a < self.end[here]) & (b < self.end[there])
            size += inside & (self.data[np.where(inside, a, 0)] == self.data[np.where(inside, b, 0)])
            # A mismatch stops here for good: sizes only grow while bytes agree.
        position = np.append(here, edge)
        order = np.argsort(position)
        return position[order], np.append(size, np.zeros(len(edge), np.int64))[order]

    def matching_statistics(self) -> np.ndarray:
        """For every position the longest string from there that also starts
        at another position."""
        position = np.arange(len(self.data))
        best = np.zeros(len(self.data), dtype=np.int64)
        for places, sizes in self.samples:
            last = np.searchsorted(places, position, side="right") - 1
            best = np.maximum(best, sizes[last] - (position - places[last]))
        return best


def _ranges(flags: np.ndarray) -> list[dict[str, int]]:
    """Runs of set flags as first and last position."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


_RANGES = "array<struct<first int, last int>>"


def _indexed(rows: pa.Table, length: int) -> pa.Table:
    """Windows of each context that occur in another one, by their run index.
    Names stay together; an index takes as many as fit ``INDEX_BYTES``."""
    names = rows.column("name").to_numpy()
    order = np.argsort(names, kind="stable")
    rows, names = rows.take(pa.array(order)), names[order]
    sizes = np.cumsum(rows.column("size").to_numpy())
    found, start = [], 0
    while start < len(names):
        end = int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + INDEX_BYTES)) + 1
        end = int(np.searchsorted(names, names[min(end, len(names)) - 1], side="right"))
        index = RunIndex(rows.column("body").slice(start, end - start).to_pylist())
        long = index.matching_statistics() >= length
        found += [(start + k, _ranges(long[a:b])) for k, (a, b) in enumerate(zip(index.bounds, index.bounds[1:]))
                  if long[a:b].any()]
        start = end
    ranges = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    return pa.table({"content": rows.column("content").take(pa.array([k for k, _ in found], pa.int64())),
                     "ranges": pa.array([r for _, r in found], ranges)})


def _repeated_windows(texts: DataFrame, length: int, pieces: tuple[int, ...]) -> DataFrame:
    """Starts of repeated windows in ``texts`` (id, bytes), as rows (id, first,
    last) of neighbouring starts."""
    kind = texts.schema["id"].dataType.simpleString()
    piece, longer = pieces[0], pieces[1:]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                owner, name, content, lo, hi = contexts(block, length, piece)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + block.first)), pa.array(name.view(np.int64)),
                     pa.array(content.view(np.int64)), pa.array(lo.astype(np.int32)),
                     pa.array(hi.astype(np.int32))], ["id", "name", "content", "lo", "hi"])

    found = stage(texts.mapInArrow(cut, f"id {kind}, name bigint, content bigint, lo int, hi int"), "contexts")
    distinct = found.groupBy("name", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "lo", "hi")).alias("one"))
    shared = stage(distinct.groupBy("name").agg(F.count(F.lit(1)).alias("variants"), F.max("copies").alias("most"))
                   .where((F.col("variants") > 1) | (F.col("most") > 1)), "shared-names")
    known = stage(distinct.join(shared.select("name", "variants"), "name"), "shared-contexts")
    everything = F.array(F.struct(F.lit(0).alias("first"), (F.col("hi") - F.col("lo")).alias("last")))
    marks = known.where(F.col("copies") > 1).select("content", F.lit(None).cast(_RANGES).alias("ranges"))

    if longer:
        wanted = (known.where(F.col("variants") > 1).groupBy("one.id").agg(F.collect_list(
            F.struct("name", "content", "copies", "variants", "one.lo", "one.hi")).alias("parts")))
        size = F.col("hi") - F.col("lo") + length
        # Texts are large beside anything else here: their side is always dealt
        # out by id, never gathered where the other side happens to lie.
        bodies = stage(wanted.hint("merge").join(texts, "id").select("bytes", F.inline("parts"))
                       .select("name", "content", "copies", "variants", size.alias("size"),
                               F.substring("bytes", F.col("lo") + 1, size).alias("body")), "context-bytes")
        total = bodies.agg(F.sum("size")).first()[0] or 0
        tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // INDEX_BYTES)
        compared = (bodies.where(F.col("variants") <= CROWDED)
                    .groupBy(F.pmod(F.xxhash64("name"), F.lit(tasks)).alias("part"))
                    .applyInArrow(lambda rows: _indexed(rows, length), f"content bigint, ranges {_RANGES}"))
        crowded = bodies.where(F.col("variants") > CROWDED)
        if not crowded.isEmpty():
            apart = _repeated_windows(crowded.select(F.col("content").alias("id"), F.col("body").alias("bytes")),
                                      length, longer)
            compared = compared.unionByName(apart.groupBy(F.col("id").alias("content")).agg(
                F.collect_list(F.struct("first", "last")).alias("ranges")))
        # What has copies is marked as a whole already.
        marks = marks.unionByName(compared.join(marks.select("content"), "content", "left_anti"))

    return (found.join(stage(marks, "repeats"), "content")
            .select("id", "lo", F.inline(F.coalesce("ranges", everything)))
            .select("id", (F.col("lo") + F.col("first")).alias("first"), (F.col("lo") + F.col("last")).alias("last")))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ranges joined where they touch or overlap."""
    for batch in batches:
        rows = []
        for ranges in batch.column(1).to_pylist():
            joined: list[dict] = []
            for r in ranges:
                if joined and r["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], r["end"])
                else:
                    joined.append(r)
            rows.append(joined)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, batch.column(1).type)], batch.schema.names)


def repeated_spans(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                   length: int = 400) -> DataFrame:
    """Repeated passages of every document that has some, as (``id_col``,
    spans): sorted, disjoint byte ranges (start, end exclusive) of the UTF-8
    text.  Matches never cross documents; occurrences within one count, also
    overlapping ones.  Null texts and texts shorter than ``length`` have none.
    Ids must be unique."""
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).cast("binary").alias("bytes"))
    windows = _repeated_windows(texts, length, tuple(max(int(length * p), 1) for p in PIECES))
    spans = windows.groupBy(F.col("id").alias(id_col)).agg(F.array_sort(F.collect_list(F.struct(
        F.col("first").alias("start"), (F.col("last") + length).alias("end")))).alias("spans"))
    return spans.mapInArrow(_merged, f"`{id_col}` {kind}, spans array<struct<start int, end int>>")


def without_spans(docs: DataFrame, spans: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(``id_col``, spans, kept: the remaining bytes) of every document."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.octet_length("body")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring("body", a + 1, b - a))
    return (docs.select(id_col, body.alias("body")).join(spans.hint("merge"), id_col, "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start int, end int>>")))
            .select(id_col, "spans", F.octet_length("body").alias("n_bytes"),
                    F.aggregate(kept, F.lit(b""), lambda a, b: F.concat(a, b)).alias("kept")))


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document inside repeated passages of 400 bytes, and a
    digest of what is left."""
    docs = load_table(spark, tables_dir, "documents")
    left = without_spans(docs, stage(repeated_spans(docs), "spans"))
    return left.select("doc_id", F.col("n_bytes").cast("bigint").alias("n_bytes"),
                       (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
                       F.size("spans").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
