"""Mixing sources to target weights by Poisson replication.

Every source has a target share of the mixed corpus.  The share divided by
what the source holds is its repetition rate; each document is repeated a
Poisson number of times with that mean, drawn by inverting the distribution
at a number hashed from the document's id, so the same seed always gives the
same mix and no task depends on another's random state.  Copies are then
dealt and ordered by another hash, which shuffles the whole corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources.staging import stage
from corvid.sources.tables import load_table


def uniform(*parts: Column) -> Column:
    """A number in (0, 1) hashed from ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson distribution as (first, steps): steps holds it at
    first, first + 1, ...; what lies outside is below double precision.

    Terms are built as logarithms, so large rates do not underflow.  From a rate
    of 1,000 on the table starts twelve standard deviations below it, so that it
    grows with the square root of the rate only."""
    spread = 12 * F.sqrt(rate) + 24
    first = F.when(rate < 1000, F.lit(0)).otherwise(F.floor(rate - spread)).cast("int")
    # log(first!) by Stirling's series, which is exact to double precision here.
    factorial = F.when(first == 0, F.lit(0.0)).otherwise(
        first * F.log(first) - first + F.log(2 * math.pi * first) / 2 + 1 / (12 * first) - 1 / (360 * F.pow(first, F.lit(3))))
    term = first * F.log(rate) - rate - factorial
    start = F.struct(term.alias("log_term"), F.exp(term).alias("total"), F.array(F.exp(term)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        term = state["log_term"] + F.log(rate) - F.log(k.cast("double"))
        total = state["total"] + F.exp(term)
        return F.struct(term.alias("log_term"), total.alias("total"),
                        F.array_append(state["steps"], total).alias("steps"))

    steps = F.aggregate(F.sequence(first + 1, F.ceil(rate + spread).cast("int")), start, step,
                        lambda state: state["steps"])
    return F.when(rate > 0, F.struct(first.alias("first"), steps.alias("steps"))).otherwise(
        F.struct(F.lit(0).alias("first"), F.array(F.lit(1.0)).alias("steps")))


def poisson_count(table: Column, point: Column) -> Column:
    """The number of repeats at ``point`` in (0, 1), by inverting the distribution."""
    return table["first"] + F.size(F.filter(table["steps"], lambda c: c < point))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, text: str = "text",
                     source: str = "source", evenness: float = 0.3,
                     epochs: float = 1.0) -> DataFrame:
    """The mean number of repeats of each source's documents, as (source, rate).

    ``weights`` holds (source, weight); a source without a weight is left out
    of the mix.  Without ``weights`` a source weighs its size to the power
    1 - ``evenness``: 0 keeps the given proportions, 1 makes all sources equal.
    The mix has ``epochs`` times the bytes of the corpus.  Sizes are bytes of
    text plus one per document; rows without a source are a source of their own."""
    sizes = stage(docs.select(F.col(source).alias("source"),
                              (F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("size"))
                  .groupBy("source").agg(F.sum("size").cast("double").alias("size")), "source-sizes")
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", 1 - evenness))
    else:
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    total = sizes.agg(F.sum("size")).first()[0] or 0.0
    weight = weighed.agg(F.sum("weight")).first()[0] or 1.0
    return weighed.select("source", (F.col("weight") / weight * total * epochs
                                     / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, text: str = "text",
                source: str = "source", id_col: str = "doc_id", evenness: float = 0.3,
                epochs: float = 1.0, seed: int = 7, copy_col: str | None = None) -> DataFrame:
    """``docs`` mixed to the target weights, in a random order.

    All columns are kept, whatever their names.  ``copy_col`` names an added
    column that numbers the copies of a row from 1.  See ``repetition_rates``
    for the weights.  Rows with equal ids get equal numbers of copies; a null
    id counts as one id; null texts take part with size 1; an empty table
    gives an empty result."""
    rates = stage(repetition_rates(docs, weights, text, source, evenness, epochs)
                  .select("source", poisson_steps(F.col("rate")).alias("poisson")), "rates")
    rows = docs.select(F.struct("*").alias("row"))
    drawn = (rows.join(rates, F.col(f"row.`{source}`").eqNullSafe(F.col("source")))
             .withColumn("point", uniform(F.lit(seed), F.col(f"row.`{id_col}`")))
             .select("row", poisson_count(F.col("poisson"), F.col("point")).alias("n"))
             .where(F.col("n") > 0)
             .select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
             .withColumn("place", F.xxhash64(F.lit(seed + 1), F.col(f"row.`{id_col}`"), F.col("copy"))))
    shuffled = drawn.repartition("place").sortWithinPartitions("place")
    added = [] if copy_col is None else [F.col("copy").alias(copy_col)]
    return shuffled.select("row.*", *added)


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table mixed to damped source weights, with copy numbers."""
    return mix_sources(load_table(spark, tables_dir, "documents"), copy_col="copy")
