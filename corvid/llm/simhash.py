"""SimHash fingerprints and a near-duplicate self-join over binary tries.

A fingerprint has 64 bits.  A text's words are lower-cased (A-Z) and read as
runs of ``shingle`` words joined by single spaces, repeats included; a bit is
set when more than half of the runs' XXH64 values (seed 42) have it set.

Texts whose fingerprints differ in at most ``radius`` bits are linked, and
every document gets the least id of the group it reaches through links.  The
join works on distinct fingerprints, so thousands of copies cost one row.
With ``radius`` errors spread over ``radius + 1`` blocks of bits, one block is
free of errors: for every block the fingerprints are rotated to start with
it, dealt out by its first bits, and each share is joined with itself by
walking a binary trie against itself, two nodes at a time, adding up the bits
in which they differ and dropping a pair of nodes as soon as that exceeds the
budget (zero within the block, ``radius`` below it).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import Texts, text_blocks
from corvid.operators.graph import component_stars
from corvid.sources.staging import stage
from corvid.sources.tables import load_table

BITS = 64
# Distinct fingerprints one task joins; a larger share is cut into slices that
# are joined two by two, so memory per task stays bounded.
SHARE_ROWS = 20_000
# Node pairs expanded at once within a task.
PAIRS_AT_ONCE = 1 << 17


def shingle_values(block: Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of the texts of a block, and the bounds of each
    text's shingles.  A text of fewer words is one shingle."""
    texts = block.lower()
    words = texts.words()
    solid = ~texts.white()
    keep = solid.copy()
    keep[words.ends[words.ends < len(keep)]] = True
    place = np.zeros(len(keep) + 1, dtype=np.int64)
    np.cumsum(keep, out=place[1:])
    line = np.where(solid, texts.data, 32)[keep].tobytes()
    per_text = np.diff(words.bounds)
    counts = np.where(per_text > 0, np.maximum(per_text - shingle + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.arange(bounds[-1]) - bounds[owner] + words.bounds[owner]
    last = np.minimum(first + shingle, words.bounds[owner + 1]) - 1
    spans = zip(place[words.starts[first]].tolist(), place[words.ends[last]].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], 42) for a, b in spans), np.uint64, len(first)), bounds


def majority_bits(values: np.ndarray, bounds: np.ndarray, at_once: int = 1 << 15) -> np.ndarray:
    """Per text the 64-bit value of bits set in more than half of its values;
    zero for a text without values."""
    votes = np.zeros((len(bounds) - 1, BITS), dtype=np.int64)
    counts = np.diff(bounds)
    for lo in range(0, len(values), at_once):
        part = values[lo:lo + at_once]
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        touched = np.flatnonzero((bounds[1:] > lo) & (bounds[:-1] < lo + len(part)) & (counts > 0))
        votes[touched] += np.add.reduceat(bits, np.maximum(bounds[touched] - lo, 0), axis=0,
                                          dtype=np.int64)
    return np.packbits(votes * 2 > counts[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                 shingle: int = 4) -> DataFrame:
    """Rows (``id_col``, fingerprint bigint) of every document; a null text
    counts as empty, and a text without words has fingerprint 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                prints = majority_bits(*shingle_values(block, shingle))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.array(prints.view(np.int64))], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"`{id_col}` {kind}, fingerprint bigint")


def trie_links(prints: np.ndarray, exact: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among sorted distinct 64-bit ``prints`` that agree in their first
    ``exact`` bits and differ in at most ``radius`` bits, as stars: every
    value that is linked at all with the least value it reaches.

    The sorted array is the trie: a node is the range of values that share a
    prefix, and a range splits where its next bit turns to one."""
    n = len(prints)
    group = np.arange(n)
    zeros = {}

    def split(lo: np.ndarray, hi: np.ndarray, depth: int) -> np.ndarray:
        if depth not in zeros:
            zeros[depth] = np.concatenate(
                ([0], np.cumsum((prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1) == 0)))
        return lo + zeros[depth][hi] - zeros[depth][lo]

    def join(a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = group[a], group[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = group[group]
                if np.array_equal(up, group):
                    break
                group[:] = up

    # Columns: range of the first node, range of the second, differing bits.
    todo = [(0, np.array([[0, n, 0, n, 0]]))] if n > 1 else []
    while todo:
        depth, pairs = todo.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            todo.append((depth, pairs[PAIRS_AT_ONCE:]))
            pairs = pairs[:PAIRS_AT_ONCE]
        # Two nodes whose values all lie in one group already add nothing.
        breaks = np.concatenate(([0, 0], np.cumsum(group[1:] != group[:-1])))
        a, a_end, b, b_end, off = pairs.T
        settled = ((breaks[a_end] == breaks[a + 1]) & (breaks[b_end] == breaks[b + 1])
                   & (group[a] == group[b]))
        a, a_end, b, b_end, off = pairs[~settled].T
        small = (a_end - a) * (b_end - b) == 1
        if depth < exact:
            small &= False
        if small.any():
            x, y = a[small], b[small]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= radius
            join(x[near], y[near])
            a, a_end, b, b_end, off = (v[~small] for v in (a, a_end, b, b_end, off))
        if depth == BITS or not len(a):
            continue
        a_mid, b_mid = split(a, a_end, depth), split(b, b_end, depth)
        same = a == b
        below = [np.stack([a, a_mid, b, b_mid, off], 1),
                 np.stack([a_mid, a_end, b_mid, b_end, off], 1)]
        if depth >= exact:
            below.append(np.stack([a, a_mid, b_mid, b_end, off + 1], 1))
            below.append(np.stack([a_mid, a_end, b, b_mid, off + 1], 1)[~same])
        below = np.concatenate(below)
        alive = ((below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])
                 & (below[:, 4] <= radius)
                 & ~((below[:, 0] == below[:, 2]) & (below[:, 1] - below[:, 0] == 1)))
        if alive.any():
            todo.append((depth + 1, below[alive]))
    linked = np.flatnonzero(group != np.arange(n))
    return linked, group[linked]


def fingerprint_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that join distinct fingerprints within ``radius`` bits into
    the same groups as all such pairs would; ``distinct`` has a column
    fingerprint without repeats and should be cheap to read twice."""
    spark = distinct.sparkSession
    blocks = radius + 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    total = distinct.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt_bits = min(math.ceil(math.log2(max(total / SHARE_ROWS, tasks / blocks, 1))) + 1,
                     min(b - a for a, b in zip(edges, edges[1:])))

    rotated = distinct.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint") if not e else
        F.shiftleft("fingerprint", e).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - e))
        for e in edges[:-1]])).alias("block", "turned")).drop("fingerprint")
    dealt = rotated.withColumn("share", F.shiftrightunsigned("turned", BITS - dealt_bits))
    sizes = dealt.groupBy("block", "share").agg(F.count(F.lit(1)).alias("n"))
    crowded = (sizes.where(F.col("n") > 2 * SHARE_ROWS)
               .select("block", "share", F.ceil(F.col("n") / SHARE_ROWS).cast("int").alias("slices")))
    # Slices of a crowded share meet two by two: a row goes to every pair of
    # slices that has its own.
    own = F.pmod(F.xxhash64("turned"), F.col("slices")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda k: k != own)
    pairs = F.transform(others, lambda k: F.least(k, own) * F.col("slices") + F.greatest(k, own))
    shares = (dealt.join(crowded, ["block", "share"], "left")
              .select("block", "share", "turned",
                      F.explode(F.coalesce(pairs, F.array(F.lit(0)))).alias("pair")))

    def links(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block = key[0].as_py()
        turned = np.sort(rows.column("turned").to_numpy().view(np.uint64))
        exact = edges[block + 1] - edges[block]
        ends = trie_links(turned, exact, radius)
        back = edges[block]
        a, b = (turned[e] if not back else (turned[e] >> np.uint64(back))
                | (turned[e] << np.uint64(BITS - back)) for e in ends)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (shares.groupBy("block", "share", "pair")
            .applyInArrow(links, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group.

    Returns (``id_col``, fingerprint bigint, component_id): the least id the
    document reaches over links, itself included.  Null and empty texts have
    fingerprint 0 and link like any other; a repeated id is one document per
    row; an empty table gives an empty result.  Other columns are not read."""
    prints = stage(fingerprints(docs, text, id_col, shingle), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct")
    groups, _ = component_stars(fingerprint_links(distinct, radius))
    named = (distinct.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = stage(named.join(firsts, "component").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table's fingerprints (16 hex digits) and groups at four
    words a shingle and at most four differing bits."""
    found = near_duplicates(load_table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
