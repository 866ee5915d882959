"""Movie titles and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year as written at the end of a title: '(' four digits ')'.
YEAR_PATTERN = "\\(\\d{4}\\)"


def extract_year(title: Column) -> Column:
    """The first '(dddd)' in the title, parentheses kept; '' when there is
    none; null for a null title."""
    return F.regexp_extract(title, YEAR_PATTERN, 0)


def strip_year(title: Column) -> Column:
    """The title with every '(dddd)' removed and nothing trimmed."""
    return F.regexp_replace(title, YEAR_PATTERN, "")


def release_year_int(title: Column) -> Column:
    """The four digits of the first '(dddd)' as an integer, else null."""
    digits = F.regexp_extract(title, "\\((\\d{4})\\)", 1)
    return F.when(digits != "", digits.cast("int"))


def clean_title(title: Column) -> Column:
    """The title without its years, white-space runs collapsed, ends trimmed."""
    collapsed = F.regexp_replace(strip_year(title), "\\s+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def movie_key(movie_id: Column) -> Column:
    """The integer value of an id written as an optional sign and decimal
    digits; null for anything else (so junk ids never match a title)."""
    return F.when(movie_id.rlike("^[+-]?[0-9]+\\z"), movie_id.try_cast("bigint"))
