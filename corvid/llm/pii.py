"""Personal data in plain and disguised form, as spans of the original text.

Plain e-mail addresses, IPv4 addresses, payment card and phone numbers are
found first.  Then the text goes through transducers that undo disguises:
look-alike letters and digits of other scripts, invisible characters, digits
spelled as words, and "at"/"dot" in words or brackets.  Each records where
every output piece came from, so what the same detectors find in the plain
form is mapped back to the characters of the source.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# The first digit of a run; from a later one the match would fail just the same.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Cyrillic and Greek letters drawn like Latin ones.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅαοινρκτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhABEKMHOPCTXIJSaoivpktABEZHIKMNOPTYX"))
_SPELLED = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
            "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# Words after which "at example.com" names a place rather than a mailbox.
_BEFORE_PLACES = frozenset(
    "a about all also and are available back be been book buy by check click course details directly discuss download "
    "event find first for found free from get go here him hosted i in info information is it join just later learn "
    "live located look looking me meet more news now of off on online only or order our out page pages posted "
    "published purchase read register same see shop sign site so sold started stay store that them there they this "
    "tickets to today up us visit was watch we website were with work working works you".split())


def _plain_forms() -> dict[int, str]:
    """Characters to plain ASCII: look-alikes, fullwidth forms, mathematical
    letters, decimal digits of every script; invisible characters to nothing."""
    forms = {ord(a): b for a, b in _LOOKALIKES.items()}
    for start, end in ((0xFF01, 0xFF5F), (0x1D400, 0x1D800)):
        for point in range(start, end):
            plain = unicodedata.normalize("NFKC", chr(point))
            if len(plain) == 1 and plain.isascii():
                forms[point] = plain
    for point in range(0x80, sys.maxunicode + 1):
        digit = unicodedata.decimal(chr(point), None)
        if digit is not None:
            forms[point] = str(digit)
    return forms | dict.fromkeys((0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF, 0x00AD), "")


_FORMS = _plain_forms()
_FORM_CHARS = frozenset(map(chr, _FORMS))
_DISGUISED = re.compile("[" + "".join(map(re.escape, _FORM_CHARS)) + "]")
# Blanks are only tried from the start of their run, so long runs stay cheap.
_BLANKS = r"(?:(?<![ \t])[ \t]++)?"
_BRACKETED = _BLANKS + r"[\[({{<][ \t]*+{0}[ \t]*+[\])}}>][ \t]*+"
_DIGIT_WORDS = "(?a:" + "|".join(_SPELLED) + ")"
_AT_SITE = r"[ \t]++at[ \t]++(?=(?:[a-z0-9-]++\.)++[a-z]{2})"
_BARE_AT = re.compile(_AT_SITE, re.IGNORECASE)
_WORDS = re.compile(
    # What every alternative starts with; most places of a text fail here.
    "(?=&|" + _BLANKS + r"(?:[\[({<]|(?:at|dot)[ \t])|\b(?:p|z|o|t[wh]|f[oi]|s[ie]|e|n))(?:"
    + "(?P<at>" + _BRACKETED.format("at") + r"|&(?:#0*+64|#x0*+40|commat);"
    # A bare "at" only counts before a name that goes on with a disguised dot,
    + r"|(?<=[a-z0-9])[ \t]++at[ \t]++(?=[a-z0-9-]++[ \t]*+[\[({<]?+[ \t]*+\bdot\b))"
    # or before one with real dots, if what precedes it can be a mailbox.
    + r"|(?P<site>(?<=[a-z0-9])" + _AT_SITE + ")"
    + "|(?P<dot>" + _BRACKETED.format("dot") + r"|&(?:#0*+46|#x0*+2e|period);|(?<=[a-z0-9])[ \t]++dot[ \t]++(?=[a-z0-9]))"
    + r"|(?P<plus>\b(?a:plus)[ \t]++(?=[0-9]|" + _DIGIT_WORDS + r"\b))"
    + r"|\b(?P<digit>" + _DIGIT_WORDS + r")\b)", re.IGNORECASE)

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        value = int(d) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", max(done, at + 1))


def plain_spans(text: str) -> list[Span]:
    """Undisguised identifiers as (start, end, kind), leftmost and without
    overlap within a kind; a match that fails its check is skipped whole."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start():
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return found


class Rewritten:
    """A text under rewriting that knows the source of every piece."""

    def __init__(self, text: str):
        self.text = text
        # Output start of each piece, its source start, its source end, and
        # whether it was copied as it is.
        self.pieces = [(0, 0, len(text), True)]

    def _source(self, place: int, end: bool) -> int:
        k = bisect_right(self.pieces, place - end, key=lambda p: p[0]) - 1
        out, start, stop, copied = self.pieces[max(k, 0)]
        return start + place - out if copied else (stop if end else start)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._source(start, False), self._source(end, True)

    def rewrite(self, pattern: re.Pattern, replace) -> None:
        """Replace every match of ``pattern`` by ``replace(match)``."""
        parts, pieces, done, size = [], [], 0, 0

        def copy(until: int) -> None:
            nonlocal size
            k = bisect_right(self.pieces, done, key=lambda p: p[0]) - 1
            place = done
            while place < until:
                out, start, stop, copied = self.pieces[k]
                following = self.pieces[k + 1][0] if k + 1 < len(self.pieces) else len(self.text)
                end = min(until, following)
                if end > place:
                    pieces.append((size, start + place - out if copied else start,
                                   start + end - out if copied else stop, copied))
                    size += end - place
                    place = end
                k += 1
            parts.append(self.text[done:until])

        for m in pattern.finditer(self.text):
            copy(m.start())
            new = replace(m)
            if new:
                pieces.append((size, *self.source_span(*m.span()), False))
                parts.append(new)
                size += len(new)
            done = m.end()
        copy(len(self.text))
        self.text, self.pieces = "".join(parts), pieces or [(0, 0, 0, True)]


def _undo_word(m: re.Match) -> str:
    if m.lastgroup == "site":
        before = re.search(r"[\w.%+-]*$", m.string[max(0, m.start() - 64):m.start()])[0]
        return m[0] if before.lower() in _BEFORE_PLACES else "@"
    return {"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or _SPELLED[m[0].lower()]


def _may_hide_words(text: str) -> bool:
    """Whether ``_WORDS`` can match: true for every text in which it does."""
    low = text.lower()
    return any(w in low for w in ("dot", "plus", "&#", "&commat;", "&period;", *_SPELLED)) \
        or "at" in low and (any(end in low for end in "])}>") or _BARE_AT.search(text) is not None)


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans including disguised ones, by start and kind.

    A disguised identifier that overlaps a plain one of its kind is only added
    if it goes beyond it, as in a number whose last digits are words."""
    plain = plain_spans(text)
    every = list(plain)
    odd = not text.isascii() and not _FORM_CHARS.isdisjoint(text)
    if odd or _may_hide_words(text):
        undone = Rewritten(text)
        if odd:
            undone.rewrite(_DISGUISED, lambda m: _FORMS[ord(m[0])])
        undone.rewrite(_WORDS, _undo_word)
        taken = {kind: sorted(s[:2] for s in plain if s[2] == kind) for kind in KINDS}
        for start, end, kind in plain_spans(undone.text) if undone.text != text else ():
            start, end = undone.source_span(start, end)
            k = bisect_right(taken[kind], (end,)) - 1
            if k < 0 or start < taken[kind][k][0] or taken[kind][k][1] < end:
                every.append((start, end, kind))
    order = lambda s: (s[0], KINDS.index(s[2]), s[1])
    return sorted(plain, key=order), sorted(every, key=order)


def personal_data(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Personal data in every whole text.

    Returns (``id_col``, plain, spans), both arrays of (start, end, kind) in
    code points, end exclusive; plain holds what needed no rewriting and is
    part of spans.  Null and empty texts have none; other columns are not read."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t.as_py() or "") for t in batch.column(1)]
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in f[k]]
                                 for f in found], pa.list_(span)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "plain", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<start int, end int, kind string>>"
    return docs.select(id_col, text).mapInArrow(run, f"`{id_col}` {kind}, plain {spans}, spans {spans}")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: plain identifiers of each kind, a digest of their spans,
    and all spans as text."""
    found = personal_data(load_table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("plain", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("plain"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
