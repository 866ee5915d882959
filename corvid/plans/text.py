"""Word statistics of line-oriented text.

Two tokenizers: the ASCII one splits at anything but ASCII letters, digits
and '_', lower-cases afterwards, drops empty tokens and eight stop words; the
Unicode one lower-cases first, splits at anything but Unicode letters,
numbers and '_', and keeps every field, empty ones included.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.spelling import SpellingIndex
from corvid.functions.text import (ASCII_SEPARATOR, STOP_WORDS, UNICODE_SEPARATOR,
                                   strip_non_ascii, tokenize_unicode)
from corvid.sources.staging import stage


def ascii_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per ASCII word occurrence (``word``), stop words removed."""
    tokens = lines.select(F.explode(F.split(F.col(value), ASCII_SEPARATOR, -1)).alias("_t"))
    return (tokens.where(F.col("_t") != "").select(F.lower("_t").alias("word"))
            .where(~F.col("word").isin(*STOP_WORDS)))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """ASCII word frequencies, most frequent first, then by word."""
    return (ascii_words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("word")))


_ASCII_WORDS_CTE = r"""
ascii_tokens AS (SELECT lower(unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+'))) AS word
                 FROM book_lines),
word_counts AS (SELECT word, count(*) AS count FROM ascii_tokens
                WHERE word <> '' AND word NOT IN ('a', 'an', 'the', 'it', 'in', 'of', 'i', 'by')
                GROUP BY word)
"""

WORD_COUNT_SQL = f"WITH {_ASCII_WORDS_CTE} SELECT word, count FROM word_counts ORDER BY count DESC, word"


def unicode_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per Unicode token occurrence (``word``), empty tokens included."""
    return lines.select(F.explode(tokenize_unicode(F.col(value))).alias("word"))


def word_count_unicode(lines: DataFrame, value: str = "value") -> DataFrame:
    """Unicode token frequencies, rarest first, with an ASCII-only label."""
    return (unicode_tokens(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .select("word", strip_non_ascii(F.col("word")).alias("ascii_word"), "count")
            .orderBy(F.asc("count"), F.asc("word")))


def token_total(lines: DataFrame, value: str = "value") -> DataFrame:
    """Number of Unicode tokens, empty ones included: one more than the
    number of separator runs on each line, counted without building arrays."""
    per_line = F.regexp_count(F.lower(F.col(value)), F.lit(UNICODE_SEPARATOR)) + 1
    return lines.agg(F.sum(per_line).cast("bigint").alias("n_tokens"))


def bigram_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Frequencies of adjacent non-empty Unicode tokens within a line."""
    # Tokens become a column first, so the split runs once per line rather
    # than once per use inside the pair expression.
    tokens = lines.select(F.filter(tokenize_unicode(F.col(value)), lambda t: t != "").alias("_t"))
    t = F.col("_t")
    n = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n),
                       lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return (tokens.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("count")))


def hapax_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """ASCII words that occur exactly once, alphabetically."""
    counts = ascii_words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") == 1).select("word").orderBy("word")


HAPAX_WORDS_SQL = f"WITH {_ASCII_WORDS_CTE} SELECT word FROM word_counts WHERE count = 1 ORDER BY word"


def word_length_histogram(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences and distinct ASCII words per word length."""
    counts = ascii_words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.groupBy(F.length("word").alias("length")).agg(
        F.sum("count").alias("n_occurrences"), F.count(F.lit(1)).alias("n_words"))


WORD_LENGTH_HISTOGRAM_SQL = f"""
WITH {_ASCII_WORDS_CTE}
SELECT CAST(length(word) AS INTEGER) AS length, CAST(sum(count) AS BIGINT) AS n_occurrences,
       count(*) AS n_words
FROM word_counts GROUP BY 1
"""


def approx_distinct_words(lines: DataFrame, value: str = "value", lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the number of distinct Unicode tokens (empty
    token included): one bounded sketch per task, merged; relative standard
    error about 1.04 / sqrt(2^lg_k), 0.41% for the default.  Sketches skip empty
    strings, hence the mark before each token."""
    return unicode_tokens(lines, value).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("_"), "word"), lg_k)).cast("bigint").alias("approx_words"))


def approx_top_words(lines: DataFrame, k: int = 100, tracked: int = 10_000,
                     value: str = "value") -> DataFrame:
    """The ``k`` most frequent ASCII words with approximate counts.

    Every task keeps a sketch of at most ``tracked`` words, and sketches merge;
    the error of a count shrinks in proportion to ``tracked``.  Where words are
    too evenly spread for the sketch to name ``k`` of them, other words of the
    text fill the list with count 0, which is within the same error."""
    words = ascii_words(lines, value).select("word")
    top = stage(words.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
                .select(F.inline("top")).select(F.col("item").alias("word"),
                                                F.col("count").alias("approx_count")), "top-words")
    if top.count() < k:
        others = (words.distinct().join(top, "word", "left_anti").orderBy("word").limit(k)
                  .select("word", F.lit(0).cast("bigint").alias("approx_count")))
        top = top.unionByName(others)
    return top.orderBy(F.desc("approx_count"), F.asc("word")).limit(k)


_UNICODE_TOKENS_CTE = r"""
unicode_tokens AS (SELECT unnest(regexp_split_to_array(lower(value), '[^\p{L}\p{N}_]+')) AS word
                   FROM book_lines)
"""

WORD_COUNT_UNICODE_SQL = f"""
WITH {_UNICODE_TOKENS_CTE}
SELECT word, regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS ascii_word, count(*) AS count
FROM unicode_tokens GROUP BY word ORDER BY count, word
"""

TOKEN_TOTAL_SQL = f"WITH {_UNICODE_TOKENS_CTE} SELECT count(*) AS n_tokens FROM unicode_tokens"

BIGRAM_COUNT_SQL = r"""
WITH toks AS (
  SELECT list_filter(regexp_split_to_array(lower(value), '[^\p{L}\p{N}_]+'), lambda t: t <> '') AS t
  FROM book_lines),
pairs AS (SELECT unnest(list_zip(t[1:len(t) - 1], t[2:])) AS p FROM toks WHERE len(t) > 1)
SELECT p[1] AS first, p[2] AS second, count(*) AS count FROM pairs GROUP BY 1, 2
"""


def spelling_candidates(lines: DataFrame, ratio: int = 20, index_words: int = 200_000) -> DataFrame:
    """For every word of the text the words one typing slip away that occur at
    least ``ratio`` times as often.

    Only frequent words can be candidates.  They go into an index that is
    shipped once to every worker; more than ``index_words`` of them are dealt to
    several indexes, each of which reads the list of words."""
    words = stage(unicode_tokens(lines).where("word != ''").groupBy("word").agg(
        F.count(F.lit(1)).alias("word_count")), "word-counts")
    frequent = words.where(F.col("word_count") >= ratio)
    parts = max(1, -(-frequent.count() // index_words))
    spark = lines.sparkSession

    def candidates(part: int) -> DataFrame:
        mine = frequent.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
        index = spark.sparkContext.broadcast(SpellingIndex({r["word"]: r["word_count"] for r in mine.toLocalIterator()}))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [{"word": word, "word_count": count, "candidate": known, "candidate_count": times}
                         for word, count in zip(*(c.to_pylist() for c in batch.columns))
                         for known, times in index.value.near(word) if times >= ratio * count]
                yield pa.RecordBatch.from_pylist(found, schema)

        schema = pa.schema([("word", pa.string()), ("word_count", pa.int64()), ("candidate", pa.string()),
                            ("candidate_count", pa.int64())])
        return words.mapInArrow(look_up, "word string, word_count bigint, candidate string, candidate_count bigint")

    return reduce(DataFrame.unionByName, map(candidates, range(parts)))
