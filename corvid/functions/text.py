"""Tokenizers and string helpers for line-oriented text."""

from __future__ import annotations

import re
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word character for the ASCII tokenizer: ASCII letters, digits and '_'.
# Everything else, accented and non-Latin letters included, separates words.
ASCII_SEPARATOR = "[^A-Za-z0-9_]+"

# The Unicode tokenizer separates at runs of anything that is not a Unicode
# letter, a Unicode number or '_'.
UNICODE_SEPARATOR = "[^\\p{L}\\p{N}_]+"

# Words dropped by the ASCII word count.
STOP_WORDS = ("a", "an", "the", "it", "in", "of", "i", "by")

_ACCENTS = re.compile("[\u0300-\u036F]+")


def split_fields(column: Column, sep: str, limit: int = -1) -> Column:
    """Split at every occurrence of the literal ``sep``; empty fields are kept.
    ``limit > 0`` caps the number of fields, the last one holding the rest."""
    return F.split(column, re.escape(sep), limit)


def tokenize_ascii(column: Column) -> Column:
    """Array of ASCII word tokens, lower-cased after splitting; may hold empty
    strings at the line's edges, which callers drop."""
    return F.transform(F.split(column, ASCII_SEPARATOR, -1), lambda t: F.lower(t))


def tokenize_unicode(column: Column) -> Column:
    """Lower-case the whole line, then split at non-word runs.

    Every field is kept: an empty line gives one empty token, and a separator
    at either edge of a line gives an empty token there."""
    return F.split(F.lower(column), UNICODE_SEPARATOR, -1)


def count_separators(column: Column, pattern: str) -> Column:
    """How many non-overlapping matches of ``pattern`` a string holds; the
    number of fields a split at ``pattern`` gives, minus one."""
    return F.regexp_count(column, F.lit(pattern))


def strip_non_ascii(column: Column) -> Column:
    """Delete every character outside ASCII; nothing is transliterated."""
    return F.regexp_replace(column, "[^\\x00-\\x7F]", "")


@F.arrow_udf(StringType())
def fold_accents(texts: pa.Array) -> pa.Array:
    """Texts without accents: decomposed (canonically), without the combining
    marks U+0300 to U+036F, and composed again.  Letters that do not decompose
    stay.  Spark has no function for Unicode normal forms."""
    def fold(text: str | None) -> str | None:
        if text is None or text.isascii():
            return text
        return normalize("NFC", _ACCENTS.sub("", normalize("NFD", text)))

    return pa.array(map(fold, texts.to_pylist()), pa.string())
