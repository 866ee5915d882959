"""Odd rows in the stages of the corpus pipeline.  All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def text_of(seed, letters, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def test_repeated_rows_leave_one_row(spark):
    rows = [(1, text_of(1, "abcdef"), "en", "s", 1)] * 3 + [(2, text_of(2, "abcdef"), "en", None, 1),
                                                            (2, text_of(2, "abcdef"), "en", "s", None)]
    rows += [(3, text_of(1, "abcdef"), "en", "s", 1), (4, None, None, None, None), (5, "", "en", "s", 0),
             (6, text_of(6, "abcdef"), "en", "s", 1)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == [field.split()[0] for field in DOCS.split(", ")]
    found = {r["doc_id"]: tuple(r) for r in kept.collect()}
    assert kept.count() == len(found) and found == {1: rows[0], 2: rows[3], 4: rows[6], 6: rows[8]}


def test_unlabelled_documents_get_their_language(spark):
    rows = [(k, text_of(k, "abcdef" if k % 2 else "mnopqr"), "one" if k % 2 else "two", "s", 1) for k in range(20)]
    rows += [(31, text_of(31, "abcdef"), None, "s", 1), (32, text_of(32, "mnopqr"), None, None, 1),
             (33, text_of(33, "mnopqr"), None, "s", 1), (33, "12 34", None, "s", 1), (34, "12 34", "one", "s", 1),
             (35, None, "one", "s", 1)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, DOCS), "")
    found = {(r["doc_id"], r["lang"]) for r in kept.collect()}
    assert found == {(k, "one" if k % 2 else "two") for k in range(20)} | {(31, "one"), (32, "two"), (33, "two")}
    assert kept.count() == 24
