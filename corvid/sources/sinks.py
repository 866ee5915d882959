"""Writers: CSV files, CSV reports and Parquet tables.

Every writer is a distributed Spark write; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

SAVE_MODES = ("errorifexists", "overwrite", "append", "ignore")


def _csv_writer(df: DataFrame, mode: str, header: bool, line_sep: str):
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    # Values are written as they are: no trimming, quotes doubled inside
    # quoted fields, and an explicit marker for null so it reads back apart
    # from the empty string.
    return (df.write.mode(mode).option("header", header).option("lineSep", line_sep)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def write_csv(df: DataFrame, path: str, *, mode: str = "errorifexists", header: bool = True,
              single_file: bool = False, order_by: Sequence[str | Column] | None = None,
              line_sep: str = "\n", headers: Sequence[str] | None = None) -> None:
    """Write ``df`` as CSV under the folder ``path``.

    ``mode`` is ``errorifexists`` (refuse an existing folder), ``overwrite``
    (replace it; a rerun after a stop leaves one complete copy), ``append``
    (add files; a rerun adds a second copy) or ``ignore``.

    ``single_file=True`` writes exactly one part file.  With ``order_by`` the
    rows are sorted by all tasks first and only the final concatenation runs
    in one task; without it the upstream stages keep their parallelism and
    one task writes.  One file suits reports, whose size is that of an
    aggregate, not of the input.

    ``headers`` renames the columns, by position, for the header line only.
    """
    if headers is not None:
        if len(headers) != len(df.columns):
            raise ValueError("headers must name every column")
        df = df.toDF(*headers)
    if order_by:
        df = df.orderBy(*order_by)
        if single_file:
            df = df.coalesce(1)
    elif single_file:
        df = df.repartition(1)
    _csv_writer(df, mode, header, line_sep).csv(path)


def write_report(df: DataFrame, path: str, headers: Sequence[str] | None = None, *,
                 order_by: Sequence[str | Column] | None = None,
                 mode: str = "errorifexists") -> None:
    """A CSV report: CRLF line ends, one file, with the given header names
    (or the column names), or no header at all when ``headers`` is empty."""
    if headers is not None and len(headers) == 0:
        write_csv(df, path, mode=mode, header=False, single_file=True, order_by=order_by,
                  line_sep="\r\n")
        return
    write_csv(df, path, mode=mode, header=True, single_file=True, order_by=order_by,
              line_sep="\r\n", headers=headers)


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists",
                partition_by: Sequence[str] | None = None) -> None:
    """Write a Parquet table; by default an existing one is refused, and
    ``mode="overwrite"`` replaces it."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
