"""Staging an intermediate result that several later steps read.

A result used twice in one plan (for example a per-movie aggregate that also
feeds a global mean, or an input that a rank reads once for its bounds and
once for the ranking) would otherwise be recomputed from the raw tables for
each use.  Staging writes it once, as Parquet under the session's checkpoint
folder, and returns a DataFrame reading it back; the written copy also cuts
the lineage, so a lost executor recomputes from the staged files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from corvid.session import scratch_path


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once under the checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
