"""Text and CSV readers.

All readers are lazy and read through Hadoop's FileSystem, so any URI the
cluster can reach (``hdfs://``, ``s3a://``, ``file:``) works as a path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a single ``value`` string column."""
    return spark.read.text(path)


# Never a field's text: stands for null while reading, so that only a bare
# empty field reads as null and a quoted one ("") as the empty string.
_NULL_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             *, header: bool = False, infer_schema: bool = False, sep: str = ",",
             line_sep: str | None = None) -> DataFrame:
    """Read CSV files.

    * ``schema`` given, ``header=False``: headerless file, fields by position.
    * ``schema`` given, ``header=True``: the header line is skipped and the
      schema's names win, by position.
    * no schema, ``infer_schema=True``: names from the header, types from an
      extra pass over the data (avoid on large inputs).
    * a schema narrower than the file keeps the leading fields and ignores the
      trailing ones (permissive mode).
    * ``sep`` may be any single character, for example a space; quoted
      fields may then hold the separator.

    Quotes are honoured, a doubled quote inside a quoted field is a quote,
    and values are not trimmed.  A bare empty field is null and a quoted
    empty field ("") is the empty string, which is how the writers here (and
    most CSV exporters) tell them apart.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("mode", "PERMISSIVE").option("nullValue", _NULL_MARK)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def split_literal(column: Column, sep: str) -> Column:
    """Split a string column at every occurrence of the literal ``sep``,
    keeping empty fields."""
    return F.split(column, re.escape(sep), -1)


def parse_fields(lines: DataFrame, spec: Sequence[tuple[str, str]] | Iterable[tuple[str, str]],
                 sep: str = ",", *, strict: bool = True, value_col: str = "value") -> DataFrame:
    """Turn text lines into typed columns by field position.

    ``spec`` lists ``(name, spark_type)`` for the leading fields; trailing
    fields are ignored, an empty field is null and no quoting is
    interpreted.  With ``strict=True`` a short line or a field that does not
    convert raises an error when read; otherwise such values become null.
    """
    split = lines.select(split_literal(F.col(value_col), sep).alias("_fields"))
    fields = F.col("_fields")
    columns = []
    for i, (name, dtype) in enumerate(spec):
        raw = F.element_at(fields, i + 1) if strict else F.get(fields, i)
        # An empty field is a missing value, as the CSV reader treats it.
        present = F.when(raw != "", raw)
        typed = present.cast(dtype) if strict else present.try_cast(dtype)
        columns.append(typed.alias(name))
    return split.select(*columns)


def rows_to_frame(spark: SparkSession, rows, schema: StructType | str | None = None) -> DataFrame:
    """A DataFrame from an RDD or list of ``Row`` objects or tuples; the
    schema is inferred from the rows when not given."""
    return spark.createDataFrame(rows, schema)
