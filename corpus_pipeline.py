"""From raw documents to a sharded training corpus.

Stages run in order; each reads what the one before it kept.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.decontaminate import benchmark_matches
from corvid.llm.language import UNKNOWN, identify_languages, language_samples
from corvid.llm.mixing import mix_sources
from corvid.llm.sharding import shard_rows
from corvid.llm.simhash import near_duplicates
from corvid.sources.staging import stage
from corvid.sources.tables import load_table


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without those in ``ids``.  The ids are written first, so that
    Spark knows their size and ships them to the documents where that is
    cheaper than shuffling texts."""
    return docs.join(stage(ids.select("doc_id").distinct(), name), "doc_id", "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language, which are those without any
    letter (null and empty texts too), and name the language of unlabelled ones.

    Languages are learned from the labelled documents; if there are none, all
    languages stay null.  Rows with the same id are judged together and stay if
    one of them has a letter.  An empty table stays empty."""
    samples = language_samples(docs)
    keyed = docs.withColumn("_key", F.struct("doc_id", F.col("lang").isNull().alias("unlabelled")))
    found = identify_languages(keyed, samples or (("unnamed", ""),), id_col="_key")
    # Few rows as a rule: labelled documents with letters need no decision.
    decided = stage(found.where(F.col("_key.unlabelled") | (F.col("language") == UNKNOWN))
                    .groupBy("_key.doc_id").agg(F.max(F.nullif("language", F.lit(UNKNOWN))).alias("_found"),
                                                F.lit(True).alias("_decided")), "languages")
    kept = docs.join(decided, "doc_id", "left").where(F.col("_decided").isNull() | F.col("_found").isNotNull())
    return (kept.withColumn("lang", F.coalesce("lang", "_found")) if samples else kept).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every near-duplicate group, as one
    row even if the id repeats (the least row then).

    Null and empty texts form one group, which keeps one document.  An empty
    table stays empty."""
    groups = near_duplicates(docs, shingle=4, radius=4)
    firsts = _without(docs, groups.where(F.col("doc_id") != F.col("component_id")), "duplicates")
    repeated = stage(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    row = F.min(F.struct(*docs.columns)).alias("row")
    return (firsts.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionByName(firsts.join(repeated, "doc_id").groupBy("doc_id").agg(row).select("row.*")))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Null and empty texts and items match nothing, so their documents stay;
    copies and repeated rows share one fate.  An empty benchmark drops nothing."""
    leaks = benchmark_matches(docs, load_table(spark, sf_dir, "benchmark"))
    return _without(docs, leaks, "contaminated").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights.

    A null source is a source like any other, and texts play no part.  Copies
    and repeated rows are drawn by themselves.  An empty table stays empty."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle into eight shards of equal row counts, adding shard and slot.

    Every row gets a slot of its own, equal rows and rows of nulls included.  An
    empty table stays empty."""
    return shard_rows(docs, shards=8)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
