"""Quality rules: simple text counts, and lines shared by many documents.

Menus, cookie notices and licence lines repeat across the documents of a
host.  Every line is hashed over its lower-cased words, the distinct
documents that hold it are counted per host, lines of enough documents count as
boilerplate, and a document that consists mostly of boilerplate is rejected.

The texts are read once: that pass gives every document's counts and its line
hashes, and all counting across documents works on those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import (Texts, Words, mix, running_sum, span_hashes, text_blocks,
                              window_hashes, window_starts)
from corvid.sources.staging import stage
from corvid.sources.tables import load_table

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Flags every element whose value occurs twice or more."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    flags = np.zeros(len(keys), dtype=bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def repeat_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words inside word windows that the text holds twice or more."""
    good = window_starts(words.bounds, REPEAT_WINDOW)
    at = np.flatnonzero(good)
    keys = window_hashes(hashes, REPEAT_WINDOW)[at] ^ (words.text_of()[at].astype(np.uint64) * _ODD)
    at = at[_repeated(keys)]
    edge = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + REPEAT_WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edge)[:-1] > 0)))
    return np.diff(covered[words.bounds])


def _line_spans(block: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every line (cut at LF)."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.sort(np.concatenate((block.offsets[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((block.offsets[1:], breaks)), kind="stable")
    return starts, ends, np.repeat(np.arange(len(block)), block.per_text(block.data == 10) + 1)


def _measure(block: Texts) -> dict[str, pa.Array]:
    words = block.words()
    hashes = words.hashes()
    starts, ends, owner = _line_spans(block)
    number = np.arange(len(starts)) - np.searchsorted(owner, np.arange(len(block)))[owner]
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = last > first
    starts, ends, owner, number, first, last = (
        v[full] for v in (starts, ends, owner, number, first, last))
    exact = span_hashes(block.data, starts, ends) ^ (owner.astype(np.uint64) * _ODD)
    earlier = len(block) * [0] if not len(exact) else (
        np.bincount(owner, minlength=len(block))
        - np.bincount(owner[np.unique(exact, return_index=True)[1]], minlength=len(block)))

    # Word positions count from the start of the line, so equal lines agree.
    lowered = Words(block.lower(), words.starts, words.ends, words.bounds).hashes()
    place = np.arange(len(lowered), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    plain, placed = running_sum(lowered), running_sum(lowered * place)
    key = mix(placed[last] - placed[first]
              - (plain[last] - plain[first]) * (first.astype(np.uint64) * np.uint64(2)))

    solid = ~block.white()
    points = np.concatenate(([0], np.cumsum(solid & ((block.data & 0xC0) != 0x80))))
    line_bounds = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
    lines = pa.ListArray.from_arrays(line_bounds, pa.StructArray.from_arrays(
        [pa.array(number.astype(np.int32)), pa.array(key.view(np.int64)),
         pa.array((points[ends] - points[starts]).astype(np.int64))], ["line", "key", "chars"]))
    return {
        "text_key": pa.array(span_hashes(block.data, block.offsets[:-1], block.offsets[1:]).view(np.int64)),
        "n_words": pa.array(np.diff(words.bounds)),
        "word_chars": pa.array(np.diff(points[block.offsets])),
        "n_symbols": pa.array(block.per_text(_IS_SYMBOL[block.data])),
        "n_dup_lines": pa.array(np.asarray(earlier, dtype=np.int64)),
        "n_repeat_words": pa.array(repeat_words(words, hashes)),
        "lines": lines,
    }


def text_counts(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                host: str = "source") -> DataFrame:
    """Counts and line hashes of every whole text (a null text counts as empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                columns = {c: batch.column(k).slice(block.first, len(block))
                           for k, c in enumerate(("id", "host"))} | _measure(block)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kinds = [docs.schema[c].dataType.simpleString() for c in (id_col, host)]
    return docs.select(F.col(id_col).alias("id"), F.col(host).alias("host"), text).mapInArrow(
        run, f"id {kinds[0]}, host {kinds[1]}, text_key bigint, "
             + "".join(f"{c} bigint, " for c in COUNTS)
             + "lines array<struct<line int, key bigint, chars bigint>>")


def line_frequency_verdicts(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                            host: str = "source", least_docs: int = 10, most_lost: float = 0.5) -> DataFrame:
    """Counts, boilerplate lines and verdict of every document.

    A line is boilerplate for a host when at least ``least_docs`` of the
    host's distinct documents hold it, however many documents the host has.
    Exact copies of a text count as one document, so a text is not rejected
    for being copied.  A document is depleted when boilerplate makes up more
    than ``most_lost`` of its word characters.

    Returns (``id_col``, the counts of ``COUNTS``, boilerplate_lines: sorted
    line numbers from 0, lost_chars, depleted).  Null texts count as empty and
    are never depleted; rows without a host share one; equal ids must have
    equal texts or their lines are judged together."""
    counted = stage(text_counts(docs, text, id_col, host), "text-counts")
    lines = counted.select("id", "host", "text_key", F.inline("lines"))
    holders = (lines.select("host", "key", "text_key").distinct()
               .groupBy("host", "key").agg(F.count(F.lit(1)).alias("docs")))
    common = stage(holders.where(F.col("docs") >= least_docs)
                   .select(F.col("host").alias("_host"), F.col("key").alias("_key")), "common-lines")
    lost = (lines.join(common, F.col("host").eqNullSafe(F.col("_host")) & (F.col("key") == F.col("_key")))
            .groupBy(F.col("id").alias("_id"))
            .agg(F.array_sort(F.collect_set("line")).alias("boilerplate_lines"),
                 F.sum("chars").alias("lost_chars")))
    return (counted.drop("lines", "host", "text_key")
            .join(lost, F.col("id").eqNullSafe(F.col("_id")), "left")
            .select(F.col("id").alias(id_col), *COUNTS,
                    F.coalesce("boilerplate_lines", F.array().cast("array<int>")).alias("boilerplate_lines"),
                    F.coalesce("lost_chars", F.lit(0)).alias("lost_chars"))
            .withColumn("depleted", F.col("lost_chars") > most_lost * F.col("word_chars")))


def without_lines(text: str, line_numbers: str) -> F.Column:
    """``text`` without the lines whose numbers (from 0) the array column holds."""
    return F.array_join(F.filter(F.split(text, "\n", -1),
                                 lambda line, k: ~F.array_contains(line_numbers, k)), "\n")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document: too short or repetitive texts
    fail at once, depleted ones by their shared lines."""
    judged = line_frequency_verdicts(load_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"),
                         (~failed & ~F.col("depleted")).alias("kept"),
                         F.size("boilerplate_lines").cast("bigint").alias("n_boilerplate_lines"))
