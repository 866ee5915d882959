"""How far the sources of each language differ in their use of words.

The counts of terms (columns) by source (rows) form a matrix that is mostly
zero.  It is cut into blocks, and a block's nonzero cells are held in a
quadtree: a square is either all zero or made of four smaller squares.  For a
group with nothing in a square, every cell there has one and the same price, so
the difference of two groups over a square without counts follows from its size
alone.  All pairs of groups go down the tree together and look at single cells
only where one of the two has a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.texts import Texts, text_blocks
from corvid.sources.staging import stage
from corvid.sources.tables import load_table

COUNT_BYTES = 4 << 20
# Groups and terms of one block.
BLOCK_GROUPS, BLOCK_TERMS = 64, 512
SCALE = 1_000_000_000
# Added to every count.
PRIOR = 5

# Letters A-Z and all bytes of other scripts make up terms; A-Z are lowered.
_TERM_BYTES = np.full(256, 0x20, dtype=np.uint8)
_TERM_BYTES[0x80:] = np.arange(0x80, 0x100)
_TERM_BYTES[ord("a"):ord("z") + 1] = _TERM_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _counts_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences, and texts that hold it."""
    groups = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"])
    pairs = {}
    group_of = np.array([pairs.setdefault((g["lang"], g["source"]), len(pairs)) for g in groups.to_pylist()])
    names = [pa.array(c) for c in zip(*pairs)]
    for block in text_blocks(batch.column(2), COUNT_BYTES):
        data = _TERM_BYTES[block.data]
        words = Texts(data, block.offsets).words()
        if not len(words.starts):
            continue
        ends = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
        terms = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(ends), pa.py_buffer(data[data != 0x20]))
        coded = terms.dictionary_encode()
        term, n = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
        text = words.text_of()
        held = np.unique(text * n + term)
        keys, counts = np.unique(group_of[text + block.first] * n + term, return_counts=True)
        texts = np.bincount(np.searchsorted(keys, group_of[held // n + block.first] * n + held % n), minlength=len(keys))
        yield pa.RecordBatch.from_arrays(
            [*(c.take(pa.array(keys // n)) for c in names), coded.dictionary.take(pa.array(keys % n)).cast(pa.string()),
             pa.array(counts), pa.array(texts)], ["lang", "source", "term", "n", "texts"])


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Rows (lang, source, term, n, texts): how often a source uses a term and in
    how many of its texts.  Terms are runs of letters A-Z, lowered, and of
    characters beyond ASCII.  Nulls are empty texts and names."""
    read = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in
                         ((lang, "lang"), (source, "source"), (text, "text"))))
    return (read.mapInArrow(lambda batches: (out for batch in batches if batch.num_rows for out in _counts_of(batch)),
                            "lang string, source string, term string, n bigint, texts bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))


def pair_differences(rows: np.ndarray, columns: np.ndarray, prices: np.ndarray, zero: np.ndarray,
                     left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What the cells with counts add to the difference of each pair of rows, beyond
    the difference of two rows without any.

    Cells (``rows``, ``columns``) have ``prices``, all others of a row its
    ``zero`` price.  ``left`` and ``right`` hold the rows of each pair."""
    depth = int(max(len(zero), columns.max() + 1) - 1).bit_length()
    table = np.repeat(zero[:, None], columns.max() + 1, axis=1)
    table[rows, columns] = prices
    # From single cells up: the squares of side 2**k that hold a count.
    filled = []
    for k in range(depth + 1):
        squares = np.zeros((((len(zero) - 1) >> k) + 1, 1 << (depth - k)), dtype=bool)
        squares[rows >> k, columns >> k] = True
        filled.append(squares)
    pair, column = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for k in range(depth, -1, -1):
        some = filled[k][left[pair] >> k, column] | filled[k][right[pair] >> k, column]
        pair, column = pair[some], column[some]
        if k:
            pair, column = np.repeat(pair, 2), np.stack([2 * column, 2 * column + 1], 1).ravel()
    a, b = left[pair], right[pair]
    change = np.abs(table[a, column] - table[b, column]) - np.abs(zero[a] - zero[b])
    total = np.zeros(len(left), dtype=np.int64)
    np.add.at(total, pair, change)
    return total


def _price(count: str, total: str) -> Column:
    """Smoothed share of ``count`` among ``total`` occurrences of ``n_terms`` terms,
    in billionths and at least 1.  Decimals keep it exact for counts of any size."""
    return F.expr(f"1 + cast({count} + {PRIOR} as decimal(20,0)) * {SCALE}BD "
                  f"div cast({total} + {PRIOR} * n_terms as decimal(20,0))")


def _block_differences(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Per pair of groups (places first < second) of a language what cells with
    counts add to their difference, summed over all blocks."""
    # A block pairs two ranges of groups over some of the terms.
    ranges = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n_groups") - 1) / BLOCK_GROUPS))
    own = F.floor(F.col("place") / BLOCK_GROUPS)
    blocks = F.ceil(F.col("n_terms") / BLOCK_TERMS)
    key = ["lang", "low", "high", "part"]

    def paired(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("_other", F.explode(ranges))
                .withColumns({"low": F.least(own, "_other"), "high": F.greatest(own, "_other")}))

    counted = (paired(cells.withColumn("part", F.pmod(F.xxhash64("term"), blocks)))
               .select(*key, "place", "term", "price"))
    # Renamed, since both sides stem from the same table of groups.
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    present = (paired(groups.where("n_terms > 0").withColumn("part", every)).select(*key, "place", "zero")
               .toDF(*key, "place", "zero"))

    def compare(block: tuple, found: pa.Table, known: pa.Table) -> pa.Table:
        lang, low, high, _ = (k.as_py() for k in block)
        if not found.num_rows:
            return pa.table({"lang": pa.array([], pa.string()), **{c: pa.array([], pa.int64()) for c in ("first", "second", "change")}})
        known = known.sort_by("place")
        place, zero = known["place"].to_numpy(), known["zero"].to_numpy()
        left, right = np.triu_indices(len(place), 1)
        if low < high:
            apart = (place[left] // BLOCK_GROUPS == low) & (place[right] // BLOCK_GROUPS == high)
            left, right = left[apart], right[apart]
        terms = found["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        change = pair_differences(np.searchsorted(place, found["place"].to_numpy()), terms, found["price"].to_numpy(),
                                  zero, left, right)
        return pa.table({"lang": [lang] * len(left), "first": place[left], "second": place[right], "change": change})

    return (counted.groupBy(*key).cogroup(present.groupBy(*key))
            .applyInArrow(compare, "lang string, first bigint, second bigint, change bigint")
            .groupBy("lang", "first", "second").agg(F.sum("change").alias("change")))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_texts: int = 30, top_terms: int = 50) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    A language keeps the terms that at least ``min_texts`` of its texts hold.
    Every group (language, source) and every language as a whole gives each
    kept term a smoothed share in billionths.  Rows (lang, source, part, item,
    value, rank): part ``pair`` holds for every other source of the language
    the sum of absolute differences of these shares; part ``term`` holds the
    ``top_terms`` terms that the source uses most beyond the language's share.
    Ranks start at 1 with the greatest value; equal values go by item.

    Null texts, languages and sources are empty.  Groups without terms have
    pairs like any other; an empty table gives an empty result."""
    counts = stage(term_counts(docs, text, lang, source), "term-counts")
    kept = stage(counts.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("n").alias("lang_n"))
                 .where(F.col("texts") >= min_texts).drop("texts"), "kept-terms")
    cells = stage(counts.drop("texts").join(kept, ["lang", "term"]), "matrix-cells")
    totals = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source")))).distinct()
    by_source = Window.partitionBy("lang").orderBy("source")
    zero = F.lit(0).cast("bigint")
    groups = stage(
        named.join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(totals, "lang", "left").fillna(0, ["total", "n_terms", "lang_total"])
        .withColumns({"place": (F.row_number().over(by_source) - 1).cast("bigint"),
                      "n_groups": F.count(F.lit(1)).over(Window.partitionBy("lang")),
                      "none": zero}), "source-groups")
    groups = groups.withColumn("zero", F.when(F.col("n_terms") > 0, _price("none", "total")).otherwise(zero))
    priced = cells.join(groups.drop("zero"), ["lang", "source"]).withColumn("price", _price("n", "total"))

    usual = _price("lang_n", "lang_total")
    terms = (priced.withColumn("value", F.col("price") - usual).where(F.col("value") > 0)
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    one, two = (groups.select("lang", F.col("source").alias(f"{c}_source"), F.col("place").alias(c), "n_terms",
                              F.col("zero").alias(f"{c}_zero")) for c in ("first", "second"))
    # All cells without counts, then what the others add to that.
    plain = F.col("n_terms") * F.abs(F.col("first_zero") - F.col("second_zero"))
    pairs = (one.join(two.drop("n_terms"), "lang").where(F.col("first") < F.col("second"))
             .join(_block_differences(priced, groups), ["lang", "first", "second"], "left")
             .withColumn("value", plain + F.coalesce("change", zero))
             .select("lang", "value", F.explode(F.array(
                 F.struct(F.col("first_source").alias("source"), F.col("second_source").alias("item")),
                 F.struct(F.col("second_source").alias("source"), F.col("first_source").alias("item")))).alias("_pair"))
             .select("lang", "_pair.source", F.lit("pair").alias("part"), "_pair.item", "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top_terms))


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of the documents differ, by language."""
    return source_divergence(load_table(spark, tables_dir, "documents"))
