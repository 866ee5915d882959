"""Rendering and small lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_line(fmt: str, *columns: Column) -> Column:
    """printf-style line, rendered by every task (for example a report line)."""
    return F.format_string(fmt, *columns)


def map_lookup(pairs: Mapping[str, str], key: Column) -> Column:
    """Look ``key`` up in a small literal map; null when it is absent.

    For tables of lookups use a join instead; this builds a literal map into
    the plan and suits a handful of entries."""
    entries = []
    for k, v in pairs.items():
        entries.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*entries), key)
