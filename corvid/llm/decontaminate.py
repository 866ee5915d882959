"""Benchmark passages inside documents.

Each benchmark item has a SimHash fingerprint over its shingles (runs of
``shingle`` words, A-Z lowered).  A document is read as windows of the items'
sizes; a window's fingerprint is looked up in a multi-index of the items:
fingerprints are cut into blocks, at most radius / blocks of the differing
bits fall into one of them, and every item is filed under all block values
within that distance, so no item within the radius is missed.  What the index
returns is verified by the exact similarity of the two shingle multisets
(shared weight over total weight, a shingle weighing its number of
occurrences).

A window can only reach the similarity if it holds a shingle of an item, at
an item's offset, so only such windows are fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from corvid.llm.texts import arrow_texts, text_blocks, window_hashes, window_starts
from corvid.sources.tables import load_table

# Benchmark text held by a task at once; a larger benchmark is matched in
# parts of this size, each against all documents.
PART_BYTES = 1 << 18
# Document text worked on at once; the working arrays take many times as much.
BLOCK_BYTES = 1 << 18
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


class BenchmarkIndex:
    """Shingles and fingerprints of benchmark items, for lookups by windows."""

    def __init__(self, ids: list, texts: list[str], shingle: int, radius: int):
        words = arrow_texts(pa.array(texts, pa.string())).lower().words()
        runs = window_hashes(words.hashes(), shingle)
        at = np.flatnonzero(window_starts(words.bounds, shingle))
        item = words.text_of()[at]
        self.ids = ids
        self.radius = radius
        self.words = np.diff(words.bounds)
        self.items = [np.unique(runs[at[item == k]], return_counts=True) for k in range(len(ids))]
        order = np.argsort(runs[at], kind="stable")
        self.runs, self.run_item = runs[at][order], item[order]
        self.run_offset = (at - words.bounds[item])[order]
        self.distinct = np.unique(self.runs)
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.distinct >> np.uint64(44)] = True
        self.prints = np.zeros(len(ids), dtype=np.uint64)
        for k, (values, counts) in enumerate(self.items):
            if len(values):
                votes = (_bits(values) * counts[:, None]).sum(0)
                self.prints[k] = np.packbits(votes * 2 > counts.sum()).view(">u8")[0]
        near = [sum(1 << b for b in flips) for n in range(radius // BLOCKS + 1)
                for flips in combinations(range(BLOCK_BITS), n)]
        filed = np.flatnonzero([len(v) > 0 for v, _ in self.items]).astype(np.int32)
        self.files = []
        for b in range(BLOCKS):
            keys = (self._block(self.prints[filed], b).astype(np.uint16)[:, None]
                    ^ np.array(near, dtype=np.uint16)).ravel()
            starts = np.concatenate(([0], np.cumsum(np.bincount(keys, minlength=1 << BLOCK_BITS))))
            self.files.append((starts, np.repeat(filed, len(near))[np.argsort(keys, kind="stable")]))

    @staticmethod
    def _block(prints: np.ndarray, b: int) -> np.ndarray:
        return (prints >> np.uint64(b * BLOCK_BITS)).astype(np.int64) & ((1 << BLOCK_BITS) - 1)

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (number in ``prints``, item) within the radius."""
        pairs = []
        for b, (starts, filed) in enumerate(self.files):
            key = self._block(prints, b)
            counts = starts[key + 1] - starts[key]
            query = np.repeat(np.arange(len(prints)), counts)
            place = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
            item = filed[starts[key][query] + place]
            good = np.bitwise_count(prints[query] ^ self.prints[item]) <= self.radius
            pairs.append(query[good] * len(self.ids) + item[good])
        pairs = np.unique(np.concatenate(pairs))
        return pairs // len(self.ids), pairs % len(self.ids)

    def candidate_runs(self, runs: np.ndarray) -> np.ndarray:
        """Positions of the shingles that some item holds."""
        at = np.flatnonzero(self.seen[runs >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.distinct, runs[at]), len(self.distinct) - 1)
        return at[self.distinct[place] == runs[at]] if len(self.distinct) else at[:0]

    def matches(self, runs: np.ndarray, hits: np.ndarray, shingle: int,
                similarity: float) -> Iterator[tuple[int, float, int, int]]:
        """Per item found in a document, the item's number and the best window:
        similarity, first word, number of words.  ``runs`` are the document's
        shingles in order, ``hits`` the positions of those that items hold."""
        lo = np.searchsorted(self.runs, runs[hits])
        counts = np.searchsorted(self.runs, runs[hits], side="right") - lo
        at = np.repeat(lo - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        starts = np.repeat(hits, counts) - self.run_offset[at]
        ends = np.minimum(starts + self.words[self.run_item[at]] - shingle + 1, len(runs))
        windows = np.unique(np.stack([np.maximum(starts, 0), ends], 1), axis=0)
        first = int(windows[:, 0].min())
        votes = np.zeros((int(windows[:, 1].max()) - first + 1, 64), dtype=np.int32)
        np.cumsum(_bits(runs[first:first + len(votes) - 1]), axis=0, out=votes[1:])
        set_bits = votes[windows[:, 1] - first] - votes[windows[:, 0] - first]
        prints = np.packbits(set_bits * 2 > np.diff(windows), axis=1).view(">u8").ravel().astype(np.uint64)
        best: dict[int, tuple[float, int, int]] = {}
        for query, item in zip(*self.within_radius(prints)):
            start, end = map(int, windows[query])
            values, weights = self.items[item]
            own, times = np.unique(runs[start:end], return_counts=True)
            _, a, b = np.intersect1d(own, values, assume_unique=True, return_indices=True)
            shared = int(np.minimum(times[a], weights[b]).sum())
            score = shared / (end - start + int(weights.sum()) - shared)
            if score >= similarity and score > best.get(item, (0,))[0]:
                best[item] = (score, start, end - start + shingle - 1)
        for item, found in sorted(best.items()):
            yield int(item), *found


def _parts(benchmark: DataFrame, text: str, id_col: str) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for item, body in benchmark.select(id_col, text).where(F.col(text).isNotNull()).toLocalIterator():
        ids.append(item)
        texts.append(body)
        size += len(body)
        if size >= PART_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      id_col: str = "doc_id", item_text: str = "text", item_id: str = "item_id",
                      shingle: int = 5, similarity: float = 0.8, radius: int = 19) -> DataFrame:
    """Benchmark items found in documents, with their best window each.

    Returns (``id_col``, ``item_id``, similarity, first_word from 0, n_words);
    clean documents have no row.  Items of fewer words than a shingle hold
    none and match nothing; null texts match nothing; an empty table on either
    side gives an empty result; repeated rows are matched each."""
    types = [docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()]
    schema = (f"`{id_col}` {types[0]}, `{item_id}` {types[1]}, similarity double, "
              "first_word bigint, n_words bigint")
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)

    def scan(ids: list, texts: list[str]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(ids, texts, shingle, radius)
            for batch in batches:
                rows, found = [], []
                for block in text_blocks(batch.column(1), BLOCK_BYTES):
                    words = block.lower().words()
                    runs = window_hashes(words.hashes(), shingle)
                    hits = index.candidate_runs(runs)
                    hits = hits[window_starts(words.bounds, shingle)[hits]]
                    cuts = np.searchsorted(hits, words.bounds)
                    for k in np.flatnonzero(np.diff(cuts)):
                        lo, hi = words.bounds[k], words.bounds[k + 1] - shingle + 1
                        for match in index.matches(runs[lo:hi], hits[cuts[k]:cuts[k + 1]] - lo,
                                                   shingle, similarity):
                            rows.append(block.first + k)
                            found.append(match)
                if rows:
                    item, score, first, n = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array([ids[k] for k in item], item_type),
                         pa.array(score, pa.float64()), pa.array(first, pa.int64()), pa.array(n, pa.int64())],
                        [id_col, item_id, "similarity", "first_word", "n_words"])
        return docs.select(id_col, text).mapInArrow(run, schema)

    result = None
    for part in _parts(benchmark, item_text, item_id):
        found = scan(*part)
        result = found if result is None else result.unionByName(found)
    return docs.sparkSession.createDataFrame([], schema) if result is None else result


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return benchmark_matches(load_table(spark, tables_dir, "documents"),
                             load_table(spark, tables_dir, "benchmark"))
