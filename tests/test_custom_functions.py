"""Analyses with functions of their own against plain versions.

Titles, pages, words, ratings and events are made up for the tests.
"""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corvid.functions.markup import page_links, resolve
from corvid.functions.spelling import LONG, SpellingIndex, one_edit_apart
from corvid.operators import folding
from corvid.plans import events, pages, ratings, samples, text

CURRENT = "user_id bigint, movie_id bigint, rating float, rated_at timestamp"


# --- titles ---------------------------------------------------------------------

def test_titles_lose_their_accents(spark):
    titles = ["Café (1999)", "Café", "Ångström ø ß æ", "", None, "ệ ǖ 한국 Й", "plain  Title", "á̧҉"]
    rows = spark.createDataFrame(list(enumerate(titles)), "movie_id bigint, title string")
    found = {r["title"]: r["folded_title"] for r in ratings.movie_titles_folded(rows).collect()}
    for title in filter(None, titles):
        bare = "".join(c for c in unicodedata.normalize("NFD", title) if not "̀" <= c <= "ͯ")
        assert found[title] == unicodedata.normalize("NFC", bare)
    assert found[None] is None and found[""] == "" and found["Café (1999)"] == "Cafe (1999)"
    again = spark.createDataFrame([(1, t) for t in found.values()], rows.schema)
    assert all(r["title"] == r["folded_title"] for r in ratings.movie_titles_folded(again).collect())


# --- links ----------------------------------------------------------------------

def test_references_resolve_as_in_the_standard():
    base = "http://a/b/c/d;p?q"
    for reference, address in {
            "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
            "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s",
            "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x", "": "http://a/b/c/d;p?q",
            ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g",
            "../..": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g", "/./g": "http://a/g",
            "/../g": "http://a/g", "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g",
            "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y",
            "g?y/../x": "http://a/b/c/g?y/../x", "g#s/../x": "http://a/b/c/g#s/../x"}.items():
        assert resolve(base, reference) == address, reference
    assert resolve("http://a?x#top", "") == "http://a?x" and resolve("http://a", "b") == "http://a/b"
    assert resolve(None, "/x") == resolve("no/scheme", "/x") == "/x"


@pytest.mark.parametrize("page, links", [
    ("<a href=x>one</a><a href='x'> two\n <b>bold</b> </a>", [("x", "one"), ("x", "two bold")]),
    ("<A HREF = \"a&amp;b&copy=1&copy\">&lt;t&gt;&nbsp;</A>", [("a&b&copy=1©", "<t>\xa0")]),
    ("<a name=n>no link</a><a href>empty</a><a href=>too</a>", [("", "empty"), ("", "too")]),
    ("<!-- <a href=c>c</a> --><!--><a href=1>1<!-- x -->y</a><!-- <a href=2>", [("1", "1y")]),
    ("<script>'<a href=s>'<!-- <script></script><a href=t> --></script><a href=u>u", [("u", "u")]),
    ("<title><a href=t></title><style><a href=s></style ><textarea><a href=r></textarea><a href=u>", [("u", "")]),
    ("<a href=1>one<a href=2 href=3>two</a>rest</a>", [("1", "one"), ("2", "two")]),
    ("a < b <a href='x>y'>1 < 2 </ a><? <a href=z>", [("x>y", "1 < 2")]),
    ("<a href=ok>kept<a href='open", [("ok", "kept")]), ("<a href=ok>kept</a><a", [("ok", "kept")]),
    ("<abbr href=x>no</abbr><a/href=x/>yes", [("x/", "yes")]), ("<", []), ("</", []), ("", []), ("<!DOCTYPE html>", []),
])
def test_links_of_any_markup(page, links):
    assert list(page_links(None, page)) == links


@given(st.lists(st.sampled_from(["<", ">", "a", "/", "!", "--", "'", '"', "=", " href=", "<a ", "</a>", "<script", "&", "#", ";"]))
       .map("".join))
def test_no_markup_fails(page):
    list(page_links("http://h/", page))


def test_page_links_table(spark):
    rows = [(1, "http://h/d/p", "<a href=x>é</a>" * 2), (2, None, "<a href='/y'>"), (3, "http://h/", None), (4, "http://h/", "text"),
            (5, "http://h/", "<p>" * 500_000 + "<a href=z>end")]
    found = pages.page_links(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert found.dtypes == [("page_id", "bigint"), ("link_no", "int"), ("address", "string"), ("link_text", "string")]
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, "http://h/d/x", "é"), (1, 2, "http://h/d/x", "é"), (2, 1, "/y", ""), (5, 1, "http://h/z", "end")]


# --- spelling -------------------------------------------------------------------

def edits(word, letters):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
            | {a + c + b[n:] for a, b in cuts for c in letters for n in (0, 1) if len(b) >= n}) - {word}


@given(st.text("abc", max_size=6), st.text("abc", max_size=6))
def test_one_edit_apart(a, b):
    assert one_edit_apart(a, b) == (b in edits(a, "abc"))


def test_long_words_are_found():
    rng = random.Random(4)
    for size in range(LONG - 3, LONG + 4):
        word = "".join(rng.choices("abcdefgh", k=size))
        known = edits(word, "ax")
        assert {w for w, _ in SpellingIndex(dict.fromkeys(known, 1)).near(word)} == known


def test_spelling_candidates_match_all_pairs(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abé界", k=rng.randint(1, 4))) for _ in range(60)]
    lines = [(" ".join(rng.choices(words, weights=[3 ** -(k % 9) for k in range(60)], k=40)),) for _ in range(200)] + [(None,), ("",)]
    counts = Counter(w for (line,) in lines for w in (line or "").split())
    want = {(a, counts[a], b, counts[b]) for a in counts for b in counts if counts[b] >= 5 * counts[a] and one_edit_apart(a, b)}
    frame = spark.createDataFrame(lines, "value string")
    for index_words in (200_000, 7):
        found = [tuple(r) for r in text.spelling_candidates(frame, 5, index_words).collect()]
        assert len(found) == len(want) > 20 and set(found) == want


# --- samples --------------------------------------------------------------------

def test_sample_is_the_same_for_any_division(spark):
    start = datetime(2020, 1, 1)
    rows = [(u, m, 0.5 + (u + m) % 10 / 2, start + timedelta(days=(u * 37 + m) % 900)) for m in range(6) for u in range(m ** 4 // 2 + 3)]
    frame = spark.createDataFrame(rows, CURRENT)
    one = {tuple(r) for r in samples.movie_rating_sample(frame.coalesce(1), 20).collect()}
    many = [tuple(r) for r in samples.movie_rating_sample(frame.orderBy("rating").repartition(13), 20).collect()]
    assert one == set(many) and len(one) == len(many)
    assert Counter(m for m, *_ in one) == {m: min(20, m ** 4 // 2 + 3) for m in range(6)}
    assert {(u, m, r, t) for m, u, r, t in one} <= set(rows)
    assert one != {tuple(r) for r in samples.movie_rating_sample(frame, 20, seed=2).collect()}


def test_newer_ratings_are_drawn_more_often(spark):
    """One of two ratings per movie, a year apart, is the newer one in two of three cases."""
    days = [datetime(2020, 1, 1), datetime(2020, 12, 31)]
    rows = [(u, m, 3.0, days[u]) for m in range(9000) for u in (0, 1)]
    drawn = samples.movie_rating_sample(spark.createDataFrame(rows, CURRENT), 1).where("user_id = 1").count()
    assert abs(drawn - 6000) < 5 * math.sqrt(9000 * 2 / 9)


def test_fold_by_key_keeps_nulls_and_types(spark):
    rows = [(k % 3 or None, "x" if k % 2 else None, k) for k in range(1000)]
    frame = spark.createDataFrame(rows, "a bigint, b string, n bigint").repartition(7)

    def add_up(table):
        return table.group_by(["a", "b"]).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"])

    want = defaultdict(int)
    for a, b, n in rows:
        want[a, b] += n
    for held in (20, 10_000):
        found = folding.fold_by_key(frame, ["a", "b"], add_up, held).collect()
        assert len(found) == 6 and {(r["a"], r["b"]): r["n"] for r in found} == want
    assert folding.fold_by_key(frame.limit(0), ["a", "b"], add_up).collect() == []


# --- similar movies -------------------------------------------------------------


# --- events ---------------------------------------------------------------------

def test_earlier_values_match_plain_version(spark):
    rng = random.Random(2)
    start = datetime(2024, 3, 30, 23)
    rows = [(k, start + timedelta(minutes=rng.randint(0, 300), microseconds=rng.randint(0, 1)), rng.choice([1, 1, 1, 2, None]),
             rng.choice(["a", "a", "a", "b", "é", None]), rng.choice([1.0, 2.0, None, None, math.nan, -5.0])) for k in range(400)]
    rows += rows[:30] + [(999, None, 1, "a", 1.0), (1000, start + timedelta(days=40), 1, "a", None)]
    schema = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"

    def number(value):
        return "nan" if value is not None and math.isnan(value) else value

    want = []
    for event_id, ts, user, kind, value in rows:
        earlier = [(t, not math.isnan(v) and -math.inf or 0, -math.inf if math.isnan(v) else v, k, v) for _, t, u, k, v in rows
                   if None not in (ts, user, kind, t, k, v) and u == user and t < ts and k != kind]
        best = max(earlier, default=(None,) * 5)
        want.append((event_id, ts, user, kind, number(value), best[0], best[3], number(best[4])))
    found = events.event_values_as_of(spark.createDataFrame(rows, schema))
    assert found.columns[5:] == ["prev_ts", "prev_event_type", "prev_value"]
    assert Counter((*r[:4], number(r[4]), *r[5:7], number(r[7])) for r in found.collect()) == Counter(want)


def test_folding_of_empty_arrow_arrays():
    assert folding._rows_of_last_key(pa.table({"a": [1, 2, 2]}), ["a"]) == 2
