"""Row filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_field_in(fields: Sequence[str], values: Iterable) -> Column:
    """True when at least one of ``fields`` equals one of ``values``; otherwise
    false, or null if a field is null, which a filter drops alike.  Plain IN
    lists joined by OR, which Spark pushes into the scan."""
    values = list(values)
    return reduce(lambda a, b: a | b,
                  [F.col(f).isin(values) for f in fields])


def filter_any_field(df: DataFrame, fields: Sequence[str], values: Iterable) -> DataFrame:
    """Rows in which any of ``fields`` equals one of ``values`` exactly."""
    return df.where(any_field_in(fields, values))
