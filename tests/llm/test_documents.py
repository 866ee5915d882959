"""Training-data operators over small tables against plain versions.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import weakref
from collections import Counter

import pytest
import xxhash

from corvid.llm import (decontaminate, interpolation, language, mixing, pii, quality, repeats, sharding,
                        simhash, warc)

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, row int, name string, block int"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, n) for n in (300, 120, 40, 200)]
    shared = words(rng, 150)
    found = [None, "", " \t\n", "One", "x y", base[0], base[0], base[1], base[1] + " end",
             base[2].upper(), base[2], base[3] + " " + shared, shared + " " + words(rng, 30),
             "é ü ß " * 200, "same line\n" * 30, words(rng, 30_000)]
    return {k * 3: t for k, t in enumerate(found)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with nulls in every other column and names that operators use inside."""
    rows = [(i, t, "xx" if i % 2 else None, None if i % 4 == 0 else "s", None, None, "n", 1)
            for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_groups(docs, none, texts):
    prints = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(len(w) - 3, 1))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in h) > len(h))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r[0]: (r[1] % (1 << 64), r[2]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(none).count() == 0


def test_crowded_shares_meet_in_slices(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARE_ROWS", 10)
    rng = random.Random(2)
    values = sorted({rng.getrandbits(30) ^ (1 << rng.randrange(64)) for _ in range(300)}
                    | {(1 << a) ^ (1 << b) for a in range(12) for b in range(12)})
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint bigint")
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 4:
                parent[max(top(a), top(b))] = min(top(a), top(b))
    want = {frozenset(v for v in values if top(v) == t) for t in map(top, values)}
    stars = {r[0] % (1 << 64): r[1] % (1 << 64)
             for r in simhash.component_stars(simhash.fingerprint_links(table))[0].collect()}
    got = {frozenset(v for v in values if stars.get(v, v) == t) for t in {stars.get(v, v) for v in values}}
    assert got == want


def test_repeated_passages(docs, none, texts, monkeypatch):
    bodies = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k:k + 400] for b in bodies.values() for k in range(len(b) - 399))
    want = {}
    for i, b in bodies.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        want[i] = bytes(c for c, g in zip(b, gone) if not g)
    for crowded in (1000, 1):
        monkeypatch.setattr(repeats, "CROWDED", crowded)
        left = repeats.without_spans(docs, repeats.repeated_spans(docs))
        assert {r["doc_id"]: bytes(r["kept"]) for r in left.collect()} == want
    assert repeats.repeated_spans(none).count() == 0


def test_line_frequency(spark, none):
    rng = random.Random(1)
    menu = "Home  | about |  Contact"
    rows = [(k, f"{words(rng, 30)}\n{menu.lower() if k % 2 else menu}", "h") for k in range(20)]
    rows += [(50, f"{menu}\nshort", "h"), (51, None, "h"), (52, menu, "other"), (53, rows[0][1], "h")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r["doc_id"]: r for r in quality.line_frequency_verdicts(table).collect()}
    assert all(got[k]["boilerplate_lines"] == [1] and not got[k]["depleted"] for k in range(20))
    assert got[50]["boilerplate_lines"] == [0] and got[50]["depleted"]
    assert not got[51]["depleted"] and got[51]["n_words"] == 0 and not got[52]["depleted"]
    kept = table.join(quality.line_frequency_verdicts(table), "doc_id").select(
        "doc_id", quality.without_lines("text", "boilerplate_lines"))
    assert dict(map(tuple, kept.collect()))[50] == "short"
    assert quality.line_frequency_verdicts(none).count() == 0


def test_shared_lines_in_hosts_of_any_size(spark):
    table = spark.range(200_020).selectExpr(
        "id AS doc_id", "if(id < 20, 'small', 'large') AS source",
        "concat('text ', id, if(id % 20 < 10 AND id < 40, '\nHome | About | Contact us', '')) AS text")
    got = quality.line_frequency_verdicts(table).where("depleted AND boilerplate_lines = array(1)")
    assert {r["doc_id"] for r in got.collect()} == {*range(10), *range(20, 30)}


def test_scores_are_probabilities(spark, docs, none):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choice(["a b", "b c", "c a"]) for _ in range(40)), k % 5 > 0) for k in range(60)]
    got = interpolation.score_texts(spark.createDataFrame(rows, "doc_id int, text string, train boolean"), "train")
    total = {c: sum(r[c] for r in got.collect() if r["doc_id"] % 5 == 0) for c in ("score", "unigram_score")}
    assert total["unigram_score"] < total["score"] < 0
    odd = interpolation.score_texts(docs.selectExpr("*", "lang IS NOT NULL AS train"), "train").collect()
    assert len(odd) == docs.count() and all(r["score"] < 0 and r["n_tokens"] > 0 for r in odd)
    assert interpolation.score_texts(none.selectExpr("*", "true AS train"), "train").count() == 0


def test_languages_on_held_out_text(spark, docs, none):
    rng = random.Random(4)
    letters = {"one": "abcdefgh", "two": "efghijkl"}
    rows = [(k, words(rng, 60, letters[lang]), lang) for k in range(60) for lang in letters]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    samples = language.language_samples(table.where("doc_id < 40"))
    found = language.identify_languages(table.where("doc_id >= 40").withColumnRenamed("lang", "truth")
                                        .selectExpr("struct(doc_id, truth) AS doc_id", "text"), samples)
    assert all(r["doc_id"]["truth"] == r["language"] and 0 <= r["score"] <= 1 for r in found.collect())
    odd = {r["doc_id"]: r["language"] for r in language.identify_languages(docs, samples).collect()}
    assert odd[0] == odd[3] == odd[6] == "und" and odd[15] == "one"
    assert language.identify_languages(none, samples).count() == 0 and language.language_samples(none) == ()


def test_languages_of_many_scripts(spark):
    rng = random.Random(8)
    scripts = {"latin": (97, 26, 60), "cyrillic": (0x430, 32, 60), "greek": (0x3B1, 17, 4), "han": (0x4E00, 5000, 60),
               "a_first": (97, 26, 60)}
    rows = []
    for lang, (start, n, labelled) in scripts.items():
        known = words(rng, 2000 if n > 100 else 150, [chr(start + k) for k in range(n)]).split()
        rows += [(f"{lang} {k}", " ".join(rng.choices(known, k=50)), lang if k < labelled else None)
                 for k in range(70)]
    table = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    samples = language.language_samples(table)
    assert len(set("".join(text for _, text in samples))) > 3000

    def phrases(text, sample):
        count, piece = 1, ""
        for letter in text:
            piece += letter
            if piece not in sample:
                count, piece = count + 1, letter if letter in sample else ""
        return count
    plain = {name: " ".join(text.split()) for name, text in samples}
    for r in language.identify_languages(table.where("lang IS NULL"), samples).collect():
        text = next(t for i, t, _ in rows if i == r["doc_id"])
        least = min(phrases(text, sample) for sample in plain.values())
        assert r["language"] == r["doc_id"].split()[0]
        assert r["match_length"] == pytest.approx(len(text.replace(" ", "")) / least)


def test_language_tables_take_little_memory():
    rng = random.Random(5)
    samples = tuple((name, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=5000))) for name in "xyz")
    tracemalloc.start()
    tables = language.Languages(samples)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * tables.table.nbytes
    # A worker that learns other languages lets go of the earlier tables.
    earlier = weakref.ref(language._languages(samples[:1]))
    language._languages(samples[1:])
    assert earlier() is None


def test_benchmark_items(spark, docs, none):
    rng = random.Random(6)
    items = [(k, words(rng, 35)) for k in range(8)] + [(8, None), (9, "two words"), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = [(k, f"{words(rng, 50)} {items[k][1].upper()} {words(rng, 50)}") for k in range(8)]
    rows += [(20, words(rng, 500)), (21, " ".join(items[0][1].split()[:15])), (22, None), (23, items[3][1])]
    found = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id int, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k) for k in range(8)} | {(23, 3)}
    assert decontaminate.benchmark_matches(docs, benchmark).count() == 0
    assert decontaminate.benchmark_matches(none, benchmark).count() == 0
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("text,kinds", [
    ("write to ann at example dot org", ["email"]), ("ann [at] example [dot] org", ["email"]),
    ("аnn@ехample.com", ["email"]), ("host 10 dot 1 dot 2 dot 3", ["ip"]),
    ("plus four nine one two three four five six seven", ["phone"]), ("４１１１ 1111 1111 1111", ["card"]),
    ("we met at noon. Then we left at 10.20.30.40", ["ip"]), ("look at this, one or two dots", []),
    ("see more at example.com &amp; at&t", [])])
def test_disguised_identifiers(text, kinds):
    _, spans = pii.find_spans(text)
    assert [s[2] for s in spans] == kinds


@pytest.mark.parametrize("text,span", [
    ("plus 49 30 1234567", (0, 18, "phone")), ("+1 202 555 01 nine nine", (0, 23, "phone")),
    ("ann { at } example.com", (0, 22, "email")), ("ann < at > example.com", (0, 22, "email")),
    ("ann [  at  ] example.com", (0, 24, "email")), ("ann (\tat\t) example.com", (0, 22, "email")),
    ("host 10.1.2.Seven", (5, 17, "ip")), ("ann at example.com", (0, 18, "email")),
    ("ann&#64;example&#x2E;com", (0, 24, "email")), ("\u0967\u0966.\u0966.\u0966.\u0967", (0, 8, "ip"))])
def test_one_disguise_is_enough(text, span):
    assert span in pii.find_spans(text)[1]
    # The words around it change nothing, nor do long blanks or an old long s.
    assert span in pii.find_spans(f"{text}\nA dot, one two three \u017fix{' ' * 50_000}")[1]


def test_plain_identifiers_match_the_patterns(docs, none):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    rng = random.Random(7)
    for k in range(30_000):
        text = "".join(rng.choice("a1@@..+- b(0_é5" if k % 3 else "1140 -5a") for _ in range(rng.randint(0, 30)))
        want = {(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text)
                if kind == "email" or kind == "ip" and all(int(x) < 256 for x in m[0].split("."))
                or kind == "phone" and 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15
                or kind == "card" and 12 <= len(re.sub(r"[^0-9]", "", m[0])) <= 19
                and luhn(re.sub(r"[^0-9]", "", m[0]))}
        assert set(pii.plain_spans(text)) == want
    assert pii.personal_data(docs).count() == docs.count() and pii.personal_data(none).count() == 0


def test_mixing(spark, docs, none):
    table = spark.createDataFrame([(k, "x" * 9, "big" if k % 10 else None) for k in range(20_000)],
                                  "doc_id int, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    got = dict(map(tuple, mixing.mix_sources(table, weights).groupBy("source").count().collect()))
    assert abs(got["big"] - 10_000) < 500 and abs(got[None] - 10_000) < 500
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(none).count() == 0


def test_repeats_invert_the_poisson_distribution(spark):
    points = [k / 40 + 0.0125 for k in range(40)]
    rates = [0.0, 0.4, 3.0, 250.0, 999.5, 1000.0, 12_345.6]
    table = spark.createDataFrame([(r, p) for r in rates for p in points], "rate double, point double")
    got = table.select("rate", "point", mixing.poisson_count(
        mixing.poisson_steps(table.rate), table.point).alias("n")).collect()
    for rate, point, n in got:
        below = lambda last: math.fsum(math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
                                       for k in range(last + 1)) if rate else 1.0
        assert (below(n - 1) if n else 0) - 1e-9 <= point <= below(n) + 1e-9
    mean = sum(r["n"] for r in got if r["rate"] == 12_345.6) / 40
    assert abs(mean - 12_345.6) < 5


def test_shards_are_exact(docs, none, spark):
    for table in (docs, docs.unionByName(docs), none, spark.range(1003).withColumnRenamed("id", "row")):
        n = table.count()
        rows = sharding.shard_rows(table, shards=4).groupBy("shard").agg({"slot": "collect_list"}).collect()
        sizes = [len(r[1]) for r in rows]
        assert sum(sizes) == n and (not n or max(sizes) - min(sizes) <= 1)
        assert all(sorted(r[1]) == list(range(len(r[1]))) for r in rows)


def test_equal_rows_spread_over_blocks(spark):
    table = spark.range(6000).selectExpr("if(id % 3 = 0, id, -1) as `order`", "null as second")
    table = table.withColumn("second", table["second"].cast("string"))
    got = sharding.shard_rows(table, shards=4, task_rows=500).collect()
    assert sorted((r["shard"], r["slot"]) for r in got) == [(s, k) for s in range(4) for k in range(1500)]
    assert Counter(r["order"] for r in got)[-1] == 4000
    # Copies make up two thirds of every stretch of slots, not a run of their own.
    first = [r["order"] for r in got if r["shard"] == 0 and r["slot"] < 300]
    assert 150 < first.count(-1) < 250


def test_shards_do_not_depend_on_settings(spark):
    table, before = spark.range(30_000), spark.conf.get("spark.sql.shuffle.partitions")
    want = sharding.shard_rows(table).orderBy("id").collect()
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sharding.shard_rows(table.repartition(5)).orderBy("id").collect() == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_drawn_counts_follow_a_permutation():
    blocks, shards, draws = [3, 0, 4, 2], [3, 3, 3], 30_000
    rng, want, got = random.Random(3), Counter(), Counter()
    shard_of = [s for s, size in enumerate(shards) for _ in range(size)]
    for seed in range(draws):
        rng.shuffle(shard_of)
        places = iter(shard_of)
        want[str([[line.count(s) for s in range(3)] for line in
                  ([next(places) for _ in range(size)] for size in blocks)])] += 1
        matrix = sharding.communication_matrix(blocks, shards, seed)
        assert [sum(line) for line in matrix] == blocks and [sum(c) for c in zip(*matrix)] == shards
        got[str(matrix)] += 1
    assert set(got) == set(want)
    assert all(abs(got[m] - n) < 6 * (2 * n) ** 0.5 + 6 for m, n in want.items())


def test_archive_round_trip(spark, tmp_out, none):
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 100
    rows = [(1, "http://a b", page), (2, None, page), (3, "", page), (4, "u", None), (5, "u", ""), (6, "u", "<b>"),
            (7, "u", "<b>"), (8, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    warc.archive_pages(pages, f"{tmp_out}/raw")
    assert warc.normalise_archives(spark, f"{tmp_out}/raw", f"{tmp_out}/normal") == len(rows)
    got = {int(r["record_id"].split(":")[-1]): r for r in warc.read_records(spark, f"{tmp_out}/normal").collect()}
    for i, _, html in rows:
        body = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        if i in (1, 2):
            assert got[i]["record_type"] == "revisit" and got[i]["refers_to"] == "urn:page:3"
        else:
            assert got[i]["record_type"] == "response" and bytes(got[i]["payload"]) == body


def test_personal_data_report(spark, tmp_out):
    texts = ["é a@b.co or c at d dot org, 10.0.0.1", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(
        f"{tmp_out}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in pii.personal_data_report(spark, tmp_out).collect()}
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    assert got == {0: (1, 1, 0, 0, digest("email:2:8,ip:28:36"), "email:2:8,email:12:26,ip:28:36"),
                   1: (0, 0, 0, 0, digest(""), "")}
