"""Differences of sources against a plain version.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corvid.llm.divergence import pair_differences, source_divergence

DOCS = "doc_id bigint, text string, lang string, source string, term string, place string"


def plain_divergence(docs: list[tuple], min_texts: int, top: int) -> set:
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    rows = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in held[lang].items() if n >= min_texts]
        sources = sorted(s for g, s in groups if g == lang)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, own[s][t] - usual[t]) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                rows |= {(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ordered)}
    return rows


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    terms = [f"{a}{b}" for a in "abcdéß" for b in "xyzüЖ界"] + ["Mixed", "CASE", "Éa"]
    made = [(rng.choice([" ", "-", "1", "\n"]).join(rng.choices(terms[:rng.randint(1, len(terms))], k=rng.randint(1, 30))),
             rng.choice(["en", "de"]), f"s{rng.randint(0, 70)}") for _ in range(600)]
    return made + [(None, "en", "silent"), ("", None, None), ("12 !", "en", None), ("ax", "rare", "one"), ("ax", "rare", "two"),
                   ("ax " * 50_000, "de", "long"), *[("ax bx", "en", "s1")] * 40]


@pytest.mark.parametrize("min_texts, top", [(30, 50), (1, 3)])
def test_divergence_matches_plain_version(spark, docs, min_texts, top):
    frame = spark.createDataFrame([(k, *d, "x", "y") for k, d in enumerate(docs)], DOCS)
    rows = [tuple(r) for r in source_divergence(frame, min_texts=min_texts, top_terms=top).collect()]
    assert len(set(rows)) == len(rows)
    assert set(rows) == plain_divergence(docs, min_texts, top)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).collect() == []


def test_pairs_of_a_sparse_matrix():
    rng = np.random.default_rng(1)
    for rows, columns in ((1, 1), (2, 1), (5, 40), (70, 9)):
        zero = rng.integers(1, 50, rows)
        full = np.repeat(zero[:, None], columns, 1)
        cells = np.unique(rng.integers(0, rows * columns, rows * columns // 6 + 1))
        full[cells // columns, cells % columns] = rng.integers(50, 99, len(cells))
        left, right = np.triu_indices(rows, 1)
        found = pair_differences(cells // columns, cells % columns, full[cells // columns, cells % columns], zero, left, right)
        want = np.abs(full[left] - full[right]).sum(1)
        assert (found + columns * np.abs(zero[left] - zero[right]) == want).all()
