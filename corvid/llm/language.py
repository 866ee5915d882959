"""Language identification by cross-parsing.

A text is parsed against a sample of each language: take the longest piece
that occurs in the sample, start a new phrase, and so on.  The suffix
automaton of the sample yields the longest matches.  In its own language a
text falls into fewer and longer phrases, so the language that needs the
fewest phrases per letter wins.

Letters are lowered, and everything between letters counts as one space.  A
long text is parsed in stretches of ``STRETCH`` letters, many at once: the
automaton is a table of next states, so one array operation advances every
stretch by a letter in every language.  The table has columns for the most
common letters; transitions by the others are few and lie in a sorted list.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.texts import Texts, text_blocks
from corvid.sources.tables import load_table

STRETCH = 1024
# Letters with a column of their own in the table; this only decides speed.
TABLE_LETTERS = 62
UNKNOWN = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring."""
    following, link, length = [{}], [-1], [0]
    last = 0
    for code in codes:
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and code not in following[state]:
            following[state][code] = new
            state = link[state]
        if state >= 0:
            target = following[state][code]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and following[state].get(code) == target:
                    following[state][code] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return following


def _counts_before(flags: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many flags are set before each place."""
    sums = np.zeros(len(flags) + 1, dtype=np.int32)
    np.cumsum(flags, out=sums[1:])
    return sums[places].astype(np.int64)


class Languages:
    """Parsing tables of every language's sample."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in samples]
        plain = ["".join(c.lower() if c.isalpha() and len(c.lower()) == 1 else " " for c in text)
                 for _, text in samples]
        common = [letter for letter, _ in Counter("".join(plain).replace(" ", "")).most_common()]
        # Codes: 0 between letters, then the table's letters, then one for all
        # letters of no sample (the table's last column), then the rarer letters.
        self.width = min(len(common), TABLE_LETTERS) + 2
        classes = {letter: k + 1 + (k >= TABLE_LETTERS) for k, letter in enumerate(common)}
        self.n_codes = len(common) + 2
        self.code = np.fromiter((classes.get(chr(p).lower(), self.width - 1) if chr(p).isalpha() else 0
                                 for p in range(0x110000)), np.min_scalar_type(self.n_codes), 0x110000)
        # An automaton has at most two states a letter.  Room for as many is asked
        # for, but only what is written takes memory.
        room = sum(2 * len(text) + 2 for text in plain) * self.width
        self.table = np.empty(room, dtype=np.int32 if room < 1 << 30 else np.int64)
        self.roots, base, rare = [], 0, {}
        # Per language, where a new phrase that starts with a rarer letter leads.
        self.rare_starts = np.zeros((len(plain), self.n_codes - self.width), dtype=np.int64)
        for line, text in enumerate(plain):
            codes = [classes[w] if w != " " else 0 for w in " ".join(text.split())]
            states = suffix_automaton(codes)
            # An entry is twice the place of the next state's line, plus one
            # where a new phrase starts.
            root = np.full(self.width, base * 2 + 1, dtype=self.table.dtype)
            self.rare_starts[line] = base * 2 + 1
            for code, state in states[0].items():
                entry = (base + state * self.width) * 2 + 1
                if code < self.width:
                    root[code] = entry
                else:
                    self.rare_starts[line, code - self.width] = entry
            table = self.table[base:base + len(states) * self.width].reshape(-1, self.width)
            table[:] = root
            for k, edges in enumerate(states):
                for code, state in edges.items():
                    entry = (base + state * self.width) * 2
                    if code < self.width:
                        table[k, code] = entry
                    else:
                        rare[(base + k * self.width) * self.n_codes + code] = entry
            self.roots.append(base * 2)
            base += table.size
            del states
        self.rare_keys = np.array([*sorted(rare), np.iinfo(np.int64).max], dtype=np.int64)
        self.rare_next = np.array([rare[key] for key in sorted(rare)], dtype=np.int64)

    def _rare_steps(self, state: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The next states by letters without a column, per language and stretch."""
        steps = self.rare_starts[:, codes - self.width]
        line, place = np.nonzero(steps != np.array(self.roots)[:, None] + 1)
        keys = (state[line, place].astype(np.int64) >> 1) * self.n_codes + codes[place]
        found = np.searchsorted(self.rare_keys, keys)
        hit = self.rare_keys[found] == keys
        steps[line[hit], place[hit]] = self.rare_next[found[hit]]
        return steps

    def phrases(self, block: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Per text, its letters, and the phrases it takes in every language."""
        points = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        chars = _counts_before((block.data & 0xC0) != 0x80, block.offsets)
        codes = self.code[points]
        letter = codes > 0
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        letters = np.diff(_counts_before(letter, chars))
        bounds = _counts_before(keep, chars)
        codes = codes[keep]
        pieces = -(-np.diff(bounds) // STRETCH)
        owner = np.repeat(np.arange(len(block)), pieces)
        starts = bounds[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        sizes = np.minimum(bounds[owner + 1] - starts, STRETCH)
        order = np.argsort(-sizes, kind="stable")
        owner, starts, sizes = owner[order], starts[order], sizes[order]
        state = np.repeat(np.array(self.roots, dtype=self.table.dtype)[:, None], len(owner), 1)
        count = np.ones(state.shape, dtype=np.int32)
        active = np.searchsorted(-sizes, -np.arange(STRETCH), side="left")
        for k in range(int(sizes[0]) if len(sizes) else 0):
            n = active[k]
            step = codes[starts[:n] + k]
            now = self.table[(state[:, :n] >> 1) + np.minimum(step, self.width - 1)]
            if len(self.rare_next):
                rare = np.flatnonzero(step >= self.width)
                now[:, rare] = self._rare_steps(state[:, rare], step[rare])
            count[:, :n] += now & 1
            state[:, :n] = now
        totals = np.stack([np.bincount(owner, line, len(block)) for line in count])
        return letters, totals


# A worker keeps its last tables for the next task, and only those: they stay in
# memory while it runs other work.
@lru_cache(maxsize=1)
def _languages(samples: tuple[tuple[str, str], ...]) -> Languages:
    return Languages(samples)


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     id_col: str = "doc_id", sample_letters: int = 50_000,
                     most_chars: int = 2_000) -> tuple[tuple[str, str], ...]:
    """A bounded sample of text per language from rows with a language.

    Texts of 200 to ``most_chars`` characters (any texts, if a language has
    none of these) are taken in a hashed order until ``sample_letters``
    characters are reached; every language of the rows is learned."""
    size = F.char_length(text)
    usable = (labelled.where(F.col(lang).isNotNull() & (size > 0))
              .select(F.col(lang).cast("string").alias("lang"), F.col(id_col).alias("id"),
                      F.substring(text, 1, most_chars).alias("text"),
                      (~size.between(200, most_chars)).alias("unfit"),
                      F.xxhash64(F.col(id_col)).alias("place")))
    rows = -(-sample_letters // 200)
    ranked = (usable.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy("unfit", "place", "text"))).where(F.col("rank") <= rows))
    before = F.coalesce(F.sum(F.char_length("text")).over(
        Window.partitionBy("lang").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = (ranked.withColumn("before", before).where(F.col("before") < sample_letters)
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("texts"))
             .select("lang", F.array_join("texts.text", "\n").alias("sample")).orderBy("lang"))
    return tuple((r["lang"], r["sample"]) for r in taken.collect())


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text",
                       id_col: str = "doc_id") -> DataFrame:
    """The language of every whole text, among those of ``samples``.

    Returns (``id_col``, language, score, match_length): the score is the
    share of phrases saved against the second-best language (1 when there is
    only one), match_length the mean letters per phrase.  A null text and a
    text without letters is ``und`` with score 0, as is every text when there
    are no samples; ties go to the first name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _languages(samples)
        for batch in batches:
            for block in text_blocks(batch.column(1), 1 << 21):
                letters, phrases = known.phrases(block)
                some = letters > 0
                best = phrases.argmin(0)
                ranked = np.sort(phrases, 0)
                score = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(ranked) > 1 else some * 1.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.array(np.where(some, np.array(known.names, dtype=object)[best], UNKNOWN), pa.string()),
                     pa.array(np.where(some, score, 0.0)),
                     pa.array(np.where(some, letters / np.maximum(ranked[0], 1), 0.0))],
                    [id_col, "language", "score", "match_length"])

    kind = docs.schema[id_col].dataType.simpleString()
    if not samples:
        return docs.select(id_col, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("match_length"))
    return docs.select(id_col, text).mapInArrow(
        run, f"`{id_col}` {kind}, language string, score double, match_length double")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of
    the labelled ones; the rest is marked as held out."""
    docs = load_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    samples = language_samples(docs.where(~held_out))
    return (identify_languages(docs, samples)
            .select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                    "score", "match_length"))
