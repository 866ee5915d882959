"""Write test tables out as the CSV and text exports the jobs read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corvid.sources.tables import load_table


def export_csv(df: DataFrame, path: str, header: bool, positional: bool | None = None) -> str:
    """Exports for the CSV reader keep '' (written quoted) apart from null;
    exports read by field position (headerless by default) write empty
    strings bare, like nulls, since positional parsing reads no quotes."""
    positional = (not header) if positional is None else positional
    writer = (df.coalesce(1).write.mode("overwrite").option("header", header)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if positional:
        writer = writer.option("emptyValue", "")
    writer.csv(path)
    return path


def export_table(spark: SparkSession, tables_dir: str, name: str, out_root: str, header: bool,
                 positional: bool | None = None) -> str:
    suffix = "_positional" if positional or (positional is None and not header) else ""
    return export_csv(load_table(spark, tables_dir, name), os.path.join(out_root, name + suffix),
                      header, positional)


def export_lines(spark: SparkSession, tables_dir: str, name: str, out_root: str) -> str:
    path = os.path.join(out_root, name + "_lines")
    load_table(spark, tables_dir, name).coalesce(1).write.mode("overwrite").text(path)
    return path
