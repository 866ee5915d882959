"""Scoring texts with a deleted-interpolation language model.

A word's probability after the word before it mixes three estimates: the pair's
relative frequency, the word's own, and a uniform one.  How much each counts
depends on how often the context was seen; contexts are bucketed by frequency
(powers of two).  The mixture weights are learned by expectation-maximisation
on held-out counts: every training token is scored by the counts that remain
when it is taken out itself.

Counts of a corpus do not fit one machine, so texts and counts stay apart.
Texts are coded once into blocks of word numbers.  Each block sends its distinct
words and pairs, with its own counts, to the partition that owns them; there
they are summed over all blocks, and every block gets its totals back.  The
traffic grows with the distinct pairs of a block, a frequent pair costs one
entry per block, and no table of counts is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import Texts, mix, text_blocks
from corvid.sources.staging import stage
from corvid.sources.tables import load_table

BLOCK_BYTES = 8 << 20
END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)
CONTEXT_BUCKETS = 48
WORD, PAIR = 0, 1
# Tokens whose counts one owner sums up; it holds at most an entry for each.
OWNER_TOKENS = 8 << 20


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes: small or slowly growing values
    leave most planes empty."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 8, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel().astype(np.uint64)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per text, and the hashes of all tokens in order."""
    words = texts.lower().words()
    stream = np.full(len(words.starts) + len(texts), END, dtype=np.uint64)
    stream[np.arange(len(words.starts)) + words.text_of()] = words.hashes()
    return np.diff(words.bounds) + 1, stream


def _coded_blocks(docs: DataFrame, text: str, id_col: str, train: str) -> DataFrame:
    """Blocks of texts: per text its id, its part in training and its number of
    tokens; the block's distinct word hashes by falling frequency; and every
    token as a number into them."""
    schema = (f"block string, ids array<{docs.schema[id_col].dataType.simpleString()}>, "
              "trained array<boolean>, sizes array<bigint>, n_words bigint, words binary, tokens binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, blocks = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch.column(2), BLOCK_BYTES):
                blocks += 1
                part = batch.column(2).slice(block.first, len(block))
                sizes, stream = map(np.concatenate, zip(*map(_tokens, text_blocks(part))))
                distinct, token, counts = np.unique(stream, return_inverse=True, return_counts=True)
                order = np.argsort(-counts, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                ids, trained = (batch.column(k).slice(block.first, len(block)) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{task}:{blocks}"]),
                    pa.array([ids.to_pylist()], pa.list_(ids.type)), pa.array([trained.to_pylist()]),
                    pa.array([sizes.tolist()]), pa.array([len(order)]),
                    pa.array([distinct[order].tobytes()]), pa.array([pack(place[token])])],
                    ["block", "ids", "trained", "sizes", "n_words", "words", "tokens"])

    return docs.select(id_col, train, text).mapInArrow(run, schema)


class _Block:
    """A coded block with its words and pairs in the order of their hashes."""

    def __init__(self, row: dict):
        self.ids, self.trained = row["ids"], np.array(row["trained"], dtype=bool)
        self.sizes = np.array(row["sizes"], dtype=np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        words = np.frombuffer(row["words"], np.uint64)
        self.token = unpack(row["tokens"], int(self.ends[-1])).astype(np.int64)
        self.before = np.concatenate(([0], self.token[:-1]))
        self.before[self.starts] = len(words)
        self.in_training = np.repeat(self.trained, self.sizes)
        # Numbers of words and of pairs by hash, and each token's place there.
        order = np.argsort(words)
        self.word_place = np.empty(len(words), dtype=np.int64)
        self.word_place[order] = np.arange(len(words))
        self.word_keys = words[order]
        hashes = np.append(words, START)
        pair = mix(hashes[self.before] * np.uint64(0x9E3779B97F4A7C15) + hashes[self.token])
        self.pair_keys, self.pair_place = np.unique(pair, return_inverse=True)

    def keys(self, kind: int) -> np.ndarray:
        return self.pair_keys if kind == PAIR else self.word_keys

    def own_counts(self, kind: int) -> np.ndarray:
        place = self.pair_place if kind == PAIR else self.word_place[self.token]
        return np.bincount(place[self.in_training], minlength=len(self.keys(kind)))


def _borders(keys: np.ndarray, owners: int) -> np.ndarray:
    """Where sorted ``keys`` pass from one owner to the next."""
    owner = ((keys >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
    return np.searchsorted(owner, np.arange(owners + 1, dtype=np.uint64))


def _total_counts(blocks: DataFrame, owners: int) -> DataFrame:
    """For every block and owner the corpus-wide training counts of the block's
    words and pairs in key order, and each owner's number of counted words."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                for kind in (WORD, PAIR):
                    keys, counts = block.keys(kind), block.own_counts(kind)
                    cuts = _borders(keys, owners)
                    parts = [(o, a, b) for o, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                    steps = np.diff(keys, prepend=np.uint64(0))
                    steps[[a for _, a, _ in parts]] = keys[[a for _, a, _ in parts]]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([o for o, _, _ in parts], pa.int32()),
                        pa.array([row["block"]] * len(parts), pa.string()),
                        pa.array([kind] * len(parts), pa.int32()),
                        pa.array([int(b - a) for _, a, b in parts], pa.int64()),
                        pa.array([pack(steps[a:b]) for _, a, b in parts], pa.binary()),
                        pa.array([pack(counts[a:b]) for _, a, b in parts], pa.binary())],
                        ["owner", "block", "kind", "n", "steps", "counts"])

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        keys = np.concatenate([np.cumsum(unpack(r["steps"], r["n"])) for r in rows])
        counts = np.concatenate([unpack(r["counts"], r["n"]) for r in rows]).astype(np.int64)
        distinct, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
        cuts = np.cumsum([0] + [r["n"] for r in rows])
        seen = [int((totals > 0).sum())] + [0] * (len(rows) - 1)
        return pa.table({"block": [r["block"] for r in rows], "owner": pa.array([r["owner"] for r in rows], pa.int32()),
                         "kind": pa.array([r["kind"] for r in rows], pa.int32()), "n": [r["n"] for r in rows],
                         "totals": pa.array([pack(totals[place[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                         "seen": seen})

    asked = blocks.mapInArrow(ask, "owner int, block string, kind int, n bigint, steps binary, counts binary")
    return asked.groupBy("owner", "kind").applyInArrow(
        answer, "block string, owner int, kind int, n bigint, totals binary, seen bigint")


def _joined(block_rows: pa.Table, totals: pa.Table) -> Iterator[tuple[_Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block with its tokens' counts: word, context, pair."""
    answers = totals.sort_by([("kind", "ascending"), ("owner", "ascending")]).to_pylist()
    counts = [np.concatenate([unpack(r["totals"], r["n"]) for r in answers if r["kind"] == kind]).astype(np.int64)
              for kind in (WORD, PAIR)]
    for row in block_rows.to_pylist():
        block = _Block(row)
        by_word = np.append(counts[WORD][block.word_place], -1)
        yield block, by_word[block.token], by_word[block.before], counts[PAIR][block.pair_place]


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, else one more than the count's power of two."""
    return np.where(context > 0, np.frexp(np.maximum(context, 1).astype(float))[1], 0)


def learn_weights(held_out: list[tuple], uniform: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per context bucket by
    expectation-maximisation over rows (bucket, tokens, pair probability,
    word probability).  Buckets without rows keep a mild default."""
    weights = np.tile([0.3, 0.6, 0.1], (CONTEXT_BUCKETS, 1))
    weights[0] = [0.0, 0.9, 0.1]
    if not held_out:
        return weights
    bucket, tokens, pair, word = (np.array(c) for c in zip(*held_out))
    estimates = np.stack([pair, word, np.full(len(pair), uniform)], 1)
    for _ in range(rounds):
        shares = weights[bucket] * estimates
        shares *= (tokens / shares.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, s, CONTEXT_BUCKETS) for s in shares.T], 1)
        full = sums.sum(1) > 0
        weights[full] = sums[full] / sums[full].sum(1, keepdims=True)
    # The uniform part keeps every word possible.
    weights = np.maximum(weights, [0.0, 0.0, 1e-6])
    return weights / weights.sum(1, keepdims=True)


def score_texts(docs: DataFrame, train: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Log10 probability of every whole text, by a model of the rows whose
    boolean column ``train`` is true (null counts as false).

    Words are lowered (A-Z) and every text ends with an end token, so a null
    or empty text is scored as that token.  Returns (``id_col``, n_tokens,
    n_known: tokens seen in training, train_tokens, unigram_score with 0.1
    added to every count, score).  With no training rows all words are equally
    likely.  Ids may repeat; an empty table gives an empty result."""
    flagged = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"),
                          F.coalesce(F.col(train), F.lit(False)).alias("train"))
    blocks = stage(_coded_blocks(flagged, "text", "id", "train"), "coded-texts")
    pairs = F.filter(F.arrays_zip("sizes", "trained"), lambda x: x["trained"])
    zero = F.lit(0).cast("bigint")
    n, starts, tokens = blocks.agg(
        F.coalesce(F.sum(F.aggregate(pairs, zero, lambda a, x: a + x["sizes"])), zero),
        F.coalesce(F.sum(F.size(pairs)), zero),
        F.coalesce(F.sum(F.aggregate("sizes", zero, lambda a, x: a + x)), zero)).first()
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), tokens // OWNER_TOKENS)
    totals = stage(_total_counts(blocks, owners), "training-counts")
    vocabulary = totals.where(F.col("kind") == WORD).agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    uniform = 1.0 / (vocabulary + 1)
    together = blocks.groupBy("block").cogroup(totals.drop("seen").groupBy("block"))

    def held_out(block_rows: pa.Table, counts: pa.Table) -> pa.Table:
        parts = []
        for block, word, context, pair in _joined(block_rows, counts):
            used = block.in_training
            word, context, pair = word[used] - 1, context[used], pair[used] - 1
            context = np.where(context < 0, starts, context) - 1
            by_pair = pair / np.maximum(context, 1)
            by_word = word / max(n - 1, 1)
            level = lambda p: np.where(p > 0, 1 + np.round(-4 * np.log2(np.maximum(p, 1e-18))), 0).astype(np.int64)
            parts.append((_bucket(context) * 256 + level(by_pair)) * 256 + level(by_word))
            parts.append((by_pair, by_word))
        cell = np.concatenate(parts[::2])
        cells, place, tokens = np.unique(cell, return_inverse=True, return_counts=True)
        sums = [np.bincount(place, np.concatenate([p[k] for p in parts[1::2]]), len(cells)) for k in (0, 1)]
        return pa.table({"cell": cells, "tokens": tokens, "pair": sums[0], "word": sums[1]})

    # Bounded by buckets and probability levels, whatever the corpus.
    cells = (together.applyInArrow(held_out, "cell bigint, tokens bigint, pair double, word double")
             .groupBy("cell").agg(F.sum("tokens"), F.sum("pair"), F.sum("word")).orderBy("cell").collect())
    weights = learn_weights([(c >> 16, t, p / t, w / t) for c, t, p, w in cells], uniform)

    def score(block_rows: pa.Table, counts: pa.Table) -> pa.Table:
        parts = []
        for block, word, context, pair in _joined(block_rows, counts):
            context = np.where(context < 0, starts, context)
            mixed = weights[_bucket(context)]
            chance = (mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(n, 1)
                      + mixed[:, 2] * uniform)
            base = np.log10((word + 0.1) / (n + 0.1 * (vocabulary + 1)))
            by_text = lambda values: np.add.reduceat(values, block.starts)
            parts.append(pa.table({"id": pa.array(block.ids, block_rows.schema.field("ids").type.value_type),
                                   "n_tokens": block.sizes, "n_known": by_text((word > 0).astype(np.int64)),
                                   "unigram_score": by_text(base), "score": by_text(np.log10(chance))}))
        return pa.concat_tables(parts)

    kind = docs.schema[id_col].dataType.simpleString()
    return (together.applyInArrow(
        score, f"id {kind}, n_tokens bigint, n_known bigint, unigram_score double, score double")
        .select(F.col("id").alias(id_col), "n_tokens", "n_known",
                F.lit(n).cast("bigint").alias("train_tokens"), "unigram_score", "score"))


def scoring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("train"))
    return (score_texts(docs, "train")
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    F.col("unigram_score").alias("base_score"), "score"))
