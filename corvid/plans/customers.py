"""Customers compared by what and how much they buy, over checked purchases."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.sources.staging import stage


def customer_segments(valid: DataFrame, k: int = 4, seeds: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Customers in ``k`` groups of similar buying behaviour, biggest spenders
    first: k-means over the logarithms of their number of purchases and of
    their total spend (at least 1), each scaled to unit deviation.

    The clustering starts once per seed and the tightest result counts.  Up to
    ``k`` kinds of customers need none: each is a group."""
    totals = valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").cast("decimal(28,2)").alias("total_spend"))
    features = totals.withColumns({
        "_often": F.log(F.col("n_purchases").cast("double")),
        "_much": F.log(F.greatest(F.col("total_spend").cast("double"), F.lit(1.0)))})
    # Staged: scaling, every round of the clustering and the result read it.
    stored = stage(features, "customer-features")
    kinds = stored.select("_much", "_often").distinct().limit(k + 1)
    if kinds.count() <= k:
        order = Window.orderBy(F.desc("_much"), F.desc("_often"))
        return (stored.join(kinds.withColumn("segment", F.row_number().over(order)), ["_much", "_often"])
                .select("customer_id", "n_purchases", "total_spend", "segment"))
    points = VectorAssembler(inputCols=["_often", "_much"], outputCol="_raw").transform(stored)
    points = StandardScaler(inputCol="_raw", outputCol="features").fit(points).transform(points)
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(points) for seed in seeds]
    best = min(models, key=lambda m: m.summary.trainingCost)
    centres = best.clusterCenters()
    by_spend = sorted(range(len(centres)), key=lambda c: (-centres[c][1], -centres[c][0]))
    segment = F.array_position(F.array(*[F.lit(c) for c in by_spend]), F.col("prediction"))
    return best.transform(points).select("customer_id", "n_purchases", "total_spend",
                                         segment.cast("int").alias("segment"))


def _least_count(share: float, total: int) -> int:
    """The least whole number that is at least ``share`` of ``total``."""
    count = max(1, int(share * total) - 1)
    while count / total < share:
        count += 1
    return count


def item_association_rules(valid: DataFrame, min_support: float = 0.05,
                           min_confidence: float = 0.5) -> DataFrame:
    """Rules "who bought these items also bought that one", from item sets that
    at least ``min_support`` of all customers bought.

    Items below that share cannot be in a rule and leave the baskets first, so
    a basket holds at most the frequent items, however much its customer buys."""
    bought = stage(valid.select("customer_id", "item_id").distinct(), "bought-items")
    n_customers = bought.select("customer_id").distinct().count()
    least = _least_count(min_support, n_customers) if n_customers else 1
    frequent = (bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= least).select("item_id"))
    baskets = stage(bought.join(frequent, "item_id", "left_semi").groupBy("customer_id")
                    .agg(F.collect_set("item_id").alias("items")).select("items"), "baskets")
    # Half a customer below the count, so that rounding cannot lose a set.
    share = (least - 0.5) / max(baskets.count(), least)
    found = FPGrowth(minSupport=share, minConfidence=min_confidence).fit(baskets).freqItemsets
    sets = stage(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("n")), "item-sets")

    rules = (sets.where(F.size("items") > 1)
             .select("items", F.col("n").alias("n_customers"), F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    given = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("_n_given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"),
                                                     F.col("n").alias("_n_single"))
    total = F.lit(float(n_customers))
    confidence = F.col("n_customers") / F.col("_n_given")
    return (rules.join(given, "antecedent").join(single, "consequent")
            .where(confidence >= min_confidence)
            .select("antecedent", "consequent", "n_customers",
                    (F.col("n_customers") / total).alias("support"), confidence.alias("confidence"),
                    (confidence / (F.col("_n_single") / total)).alias("lift")))
