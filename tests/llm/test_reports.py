"""Reports and the corpus pipeline over small tables, against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from corvid.llm import (decontaminate, interpolation, language, mixing, quality, repeats, sharding,
                        simhash, warc)

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string"
ITEMS = "item_id bigint, text string"
PAGES = "page_id bigint, url string, html string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Documents by id, and benchmark items; ids 200 to 299 are not clean."""
    rng = random.Random(11)
    letters = {"one": "abcdefgh", "two": "mnopqrst"}
    rows = {k: (words(rng, 80, letters[lang]), lang) for k, lang in enumerate(["one", "two"] * 40)}
    items = {k: words(rng, 40) for k in range(3)}
    rows |= {200: (None, None), 201: ("", "one"), 202: (" \n\t", None), 203: ("12 34 !", None),
             210: (rows[0][0], "one"), 211: (rows[0][0], None), 212: (rows[1][0].upper(), "two"),
             220: (f"{words(rng, 60)} {items[1]} {words(rng, 60)}", "one")}
    rows |= {300: ("é$ " * 7 + "\nsame  line\nsame  line\n \n \nü\x0b|x\x1fy\xa0z", "one"),
             301: (words(rng, 20_000), "one")}
    return rows, items


@pytest.fixture(scope="module")
def tables(spark, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows, items = corpus
    spark.createDataFrame([(i, t, lang, None if i % 7 == 0 else "s", None, "kept") for i, (t, lang) in rows.items()],
                          DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*items.items(), (8, None), (9, "")], ITEMS).write.parquet(f"{folder}/benchmark.parquet")
    page = "<p>ü</p>" * 200
    spark.createDataFrame([(1, "u", page), (2, None, page), (3, "u", None), (4, "u", "<b>"), (5, "u", "<b>")],
                          PAGES).write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("documents", DOCUMENTS), ("benchmark", ITEMS), ("pages", PAGES)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_quality_counts(spark, tables, corpus):
    want = {}
    for i, (text, _) in corpus[0].items():
        found = split_words(text)
        windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
        times = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        want[i] = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
                   len(lines) - len(set(lines)), len(again),
                   len(found) < 10 or 100 * len(again) > 20 * len(found))
    got = quality.quality_report(spark, tables).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in got} == want
    assert all(r["kept"] for r in got if r["doc_id"] < 200)


def test_base_scores(spark, tables, corpus):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {i: [*split_words((t or "").translate(lower)), None] for i, (t, _) in corpus[0].items()}
    counts = Counter(w for i, ws in tokens.items() if remainder(i, 10) for w in ws)
    total = sum(counts.values())
    got = {r["doc_id"]: r for r in interpolation.scoring_report(spark, tables).collect()}
    assert got.keys() == tokens.keys()
    for i, ws in tokens.items():
        score = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (
            remainder(i, 10) == 0, len(ws), sum(w in counts for w in ws), total)
        assert got[i]["base_score"] == pytest.approx(score, rel=1e-9) and got[i]["score"] < 0


def test_predicted_languages(spark, tables, corpus):
    got = {r["doc_id"]: r for r in language.language_report(spark, tables).collect()}
    assert got.keys() == corpus[0].keys()
    for i, (_, lang) in corpus[0].items():
        assert got[i]["held_out"] == (remainder(i, 4) == 2) and 0 <= got[i]["score"] <= 1
        assert got[i]["lang_pred"] == ("und" if 200 <= i < 210 else lang or "one")


def test_archived_pages(spark, tables):
    page = ("<p>ü</p>" * 200).encode()
    sha1 = lambda data: hashlib.sha1(data).hexdigest()
    got = {tuple(r)[:5] for r in warc.archive_report(spark, tables).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()}
    assert got == {(1, len(page), sha1(page), "revisit", 2), (2, len(page), sha1(page), "response", None),
                   (3, 0, sha1(b""), "response", None), (4, 3, sha1(b"<b>"), "response", None),
                   (5, 3, sha1(b"<b>"), "response", None)}


def test_removed_passages(spark, tables, corpus):
    bodies = {i: (t or "").encode() for i, (t, _) in corpus[0].items()}
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.repeats_report(spark, tables).collect()}
    sha256 = lambda data: hashlib.sha256(data).hexdigest()
    whole = {i: (len(b), 0, 0, sha256(b)) for i, b in bodies.items()}
    copies = [i for i in (0, 210, 211) if len(bodies[i]) >= 400]
    assert got == whole | {i: (len(bodies[i]), len(bodies[i]), 1, sha256(b"")) for i in copies}


def test_shards_of_documents(spark, tables, corpus):
    got = sharding.shard_report(spark, tables).collect()
    bodies = {i: (t or "").encode() for i, (t, _) in corpus[0].items()}
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in got} == {
        (i, len(b) + 1, zlib.crc32(b)) for i, b in bodies.items()}
    sizes = Counter(r["shard"] for r in got)
    assert sizes.keys() == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_pipeline_keeps_unlabelled_documents(spark, tables, corpus):
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr(
        "* EXCEPT (lang)", "CAST(NULL AS string) AS lang")
    kept = corpus_pipeline.identify_language(spark, docs, tables)
    assert {r["doc_id"] for r in kept.collect()} == set(corpus[0]) - {200, 201, 202, 203}


def test_pipeline_keeps_clean_documents(spark, tables, corpus):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, step in corpus_pipeline.STAGES[:3]:
        docs = step(spark, docs, tables)
        kept[name] = {r[0] for r in docs.select("doc_id").collect()}
        assert docs.columns == [field.split()[0] for field in DOCUMENTS.split(", ")]
    every = set(corpus[0])
    assert every - kept["language"] == {200, 201, 202, 203}
    assert kept["language"] - kept["near duplicates"] == {210, 211, 212}
    assert kept["near duplicates"] - kept["decontamination"] == {220}
    final = corpus_pipeline.run(spark, tables).collect()
    assert {r["doc_id"] for r in final} <= kept["decontamination"] and len(final) > 40


def test_reports_of_empty_tables(spark, empty_tables):
    for report in (warc.archive_report, language.language_report, decontaminate.contamination_report,
                   quality.quality_report, interpolation.scoring_report, mixing.mixed_corpus,
                   repeats.repeats_report, simhash.near_duplicate_report, sharding.shard_report,
                   corpus_pipeline.run):
        assert report(spark, empty_tables).count() == 0
