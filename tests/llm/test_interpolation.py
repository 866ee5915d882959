"""Scores of the interpolated language model against a plain version.  All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from corvid.llm import interpolation
from corvid.llm.interpolation import score_texts

DOCS = "doc_id bigint, text string, train boolean"


def bucket(context):
    return context.bit_length()


def plain_scores(rows):
    """Base-10 scores by the definition, one token after the other."""
    texts = [(i, [w.lower() for w in (text or "").split()] + [None], bool(train)) for i, text, train in rows]
    words, pairs, starts = Counter(), Counter(), 0
    for _, tokens, train in texts:
        if train:
            words.update(tokens)
            pairs.update(zip(["start", *tokens], tokens))
            starts += 1
    n, uniform = sum(words.values()), 1 / (len(words) + 1)
    seen = lambda before: starts if before == "start" else words[before]
    # Every training token is scored by what the others leave of the counts.
    held_out = defaultdict(list)
    for _, tokens, train in texts:
        for before, word in zip(["start", *tokens], tokens) if train else ():
            context = seen(before) - 1
            held_out[bucket(context)].append(((pairs[before, word] - 1) / max(context, 1), (words[word] - 1) / (n - 1), uniform))
    weights = {0: (0.0, 0.9, 0.1)}
    for b, estimates in held_out.items():
        mix = weights.get(b, (0.3, 0.6, 0.1))
        for _ in range(60):
            sums = [0.0] * 3
            for each in estimates:
                shares = [m * e for m, e in zip(mix, each)]
                sums = [s + x / sum(shares) for s, x in zip(sums, shares)]
            mix = [s / sum(sums) for s in sums]
        # No word is impossible.
        mix = [mix[0], mix[1], max(mix[2], 1e-6)]
        weights[b] = [m / sum(mix) for m in mix]
    scores = []
    for i, tokens, _ in texts:
        total = 0.0
        for before, word in zip(["start", *tokens], tokens):
            context = seen(before)
            mix = weights.get(bucket(context), (0.3, 0.6, 0.1))
            total += math.log10(mix[0] * pairs[before, word] / max(context, 1) + mix[1] * words[word] / n + mix[2] * uniform)
        scores.append((i, len(tokens), sum(w in words for w in tokens), n, total))
    return scores


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    chain = {w: rng.choices("abcdefgh", k=3) for w in "abcdefgh"}
    made = []
    for i in range(120):
        word, text = rng.choice("abcdefgh"), []
        for _ in range(rng.randint(0, 40)):
            text.append(word * rng.choice((1, 2)))
            word = rng.choice(chain[word])
        made.append((i, " ".join(text), i % 4 > 0))
    return made + [(200, None, True), (201, "", None), (202, "unseen A B", False)]


@pytest.mark.parametrize("files", [1, 2])
def test_scores_match_plain_version(spark, rows, tmp_out, files, monkeypatch):
    """A table stored twice holds every text twice, in different tasks."""
    monkeypatch.setattr(interpolation, "OWNER_TOKENS", 100)
    for k in range(files):
        spark.createDataFrame(rows, DOCS).coalesce(1).write.mode("append").parquet(tmp_out)
    found = sorted(tuple(r) for r in score_texts(spark.read.parquet(tmp_out), "train").drop("unigram_score").collect())
    want = sorted(plain_scores(rows * files))
    assert [f[:4] for f in found] == [w[:4] for w in want]
    # Held-out tokens are pooled by similar probabilities before the weights are learned.
    assert [f[4] for f in found] == pytest.approx([w[4] for w in want], rel=5e-3)
