"""What sources of documents have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = " \t\r"


def source_overlap(documents: DataFrame) -> DataFrame:
    """Pairs of sources and how many distinct lines occur in both.

    Lines are compared by a hash of 128 bits, without outer blanks.  Lines held
    by the same sources are counted together before any pairs are made, so a
    notice that all sources carry costs one more in a count."""
    line = F.btrim("line", F.lit(BLANK))
    held = (documents.where(F.col("source").isNotNull() & F.col("text").isNotNull())
            .select("source", F.explode(F.split("text", "\n", -1)).alias("line")).where(line != "")
            .select("source", F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")).distinct())
    together = (held.groupBy("a", "b").agg(F.array_sort(F.collect_list("source")).alias("sources"))
                .where(F.size("sources") > 1).groupBy("sources").agg(F.count(F.lit(1)).alias("n")))
    return (together.select("sources", F.posexplode("sources").alias("place", "source_a"), "n")
            .select("source_a", F.explode(F.slice("sources", F.col("place") + 2, F.size("sources"))).alias("source_b"), "n")
            .groupBy("source_a", "source_b").agg(F.sum("n").alias("n_shared_lines")))


SOURCE_OVERLAP_SQL = """
WITH lines AS (SELECT DISTINCT source, trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(13)) AS line
               FROM documents WHERE source IS NOT NULL AND text IS NOT NULL)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared_lines
FROM lines a JOIN lines b ON a.line = b.line AND a.source < b.source
WHERE a.line <> '' GROUP BY a.source, b.source
"""
