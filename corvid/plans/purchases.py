"""Customer purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.numeric import exact_sum, is_digits, to_cents
from corvid.operators.ordering import global_rank
from corvid.sources.staging import stage


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Total of non-null amounts per customer id text (null ids one group),
    largest first.  Amounts are added as decimals, so the total does not
    depend on the order partial sums are combined in."""
    return (purchases.groupBy("customer_id")
            .agg(exact_sum(F.col("amount")).alias("total_sale"))
            .orderBy(F.desc_nulls_last("total_sale"), F.asc_nulls_first("customer_id")))


CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_sale
FROM purchase_records GROUP BY customer_id
ORDER BY total_sale DESC NULLS LAST, customer_id NULLS FIRST
"""


def validate_purchases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw purchases into typed valid rows and rejected rows.

    Valid: a customer id of 1 to 18 digits once outer spaces are removed, and
    an amount.  The id becomes an integer and the amount is rounded half up
    to cents.  Rejected rows keep their columns plus ``reason``."""
    customer = F.trim(F.col("customer_id"))
    reason = (F.when(F.col("customer_id").isNull() | ~is_digits(customer, 1, 18),
                     F.lit("customer_id"))
              .when(F.col("amount").isNull(), F.lit("amount")))
    checked = raw.withColumn("reason", reason)
    valid = (checked.where(F.col("reason").isNull())
             .select(customer.cast("bigint").alias("customer_id"), "item_id",
                     to_cents(F.col("amount")).alias("amount")))
    return valid, checked.where(F.col("reason").isNotNull())


def purchases_ingest_validate(raw: DataFrame) -> DataFrame:
    """Valid purchases with repeats removed."""
    valid, _ = validate_purchases(raw)
    return valid.distinct()


VALID_PURCHASES_CTE = """
valid_purchases AS (
  SELECT DISTINCT CAST(trim(customer_id) AS BIGINT) AS customer_id, item_id,
         CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DECIMAL(18, 2)) AS amount
  FROM purchase_records
  WHERE regexp_full_match(trim(customer_id), '[0-9]{1,18}') AND amount IS NOT NULL)
"""

PURCHASES_INGEST_VALIDATE_SQL = f"WITH {VALID_PURCHASES_CTE} SELECT * FROM valid_purchases"


def customer_spend_ranked(valid: DataFrame) -> DataFrame:
    """Exact total per customer, its rank (ties share one) and its share of
    all spend, by rank then customer id."""
    # Totals are staged once: the grand total, the rank bounds and the
    # ranking all read them.
    totals = stage(valid.groupBy("customer_id").agg(F.sum("amount").alias("total_spend")),
                   "customer-totals")
    grand = F.lit(totals.select(F.sum("total_spend").cast("double")).first()[0]).cast("double")
    ranked = global_rank(totals, [("total_spend", False)], name="spend_rank", ties="rank",
                         stage_input=False)
    return (ranked.select("customer_id", "total_spend", "spend_rank",
                          F.try_divide(F.col("total_spend").cast("double"), grand).alias("share"))
            .orderBy("spend_rank", "customer_id"))


CUSTOMER_SPEND_RANKED_SQL = f"""
WITH {VALID_PURCHASES_CTE},
totals AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend
           FROM valid_purchases GROUP BY customer_id)
SELECT customer_id, total_spend,
       CAST(rank() OVER (ORDER BY total_spend DESC) AS INTEGER) AS spend_rank,
       CAST(total_spend AS DOUBLE) / (SELECT CAST(sum(total_spend) AS DOUBLE) FROM totals) AS share
FROM totals ORDER BY spend_rank, customer_id
"""


def customer_item_concentration(valid: DataFrame) -> DataFrame:
    """Per customer over checked purchases: distinct items, total spend, the
    item with the largest spend (least item id on ties), its spend and its
    share of the total (null when the total is zero).

    Spend is first summed per (customer, item), which spreads a hot customer
    over all tasks; the per-customer step then sees one row per item."""
    per_item = valid.groupBy("customer_id", "item_id").agg(F.sum("amount").alias("spend"))
    best = F.min(F.struct((-F.col("spend")).alias("neg"), F.col("item_id").alias("item")))
    per_customer = per_item.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("spend").cast("decimal(38,2)").alias("total_spend"),
        best.alias("_best"))
    top_spend = (-F.col("_best.neg")).cast("decimal(28,2)")
    return per_customer.select(
        "customer_id", "n_items", "total_spend", F.col("_best.item").alias("top_item"),
        top_spend.alias("top_item_spend"),
        F.try_divide(top_spend.cast("double"), F.col("total_spend").cast("double")).alias("top_item_share"))


CUSTOMER_ITEM_CONCENTRATION_SQL = f"""
WITH {VALID_PURCHASES_CTE},
ci AS (SELECT customer_id, item_id, sum(amount) AS spend FROM valid_purchases GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, item_id) AS rn FROM ci)
SELECT customer_id, count(*) AS n_items, CAST(sum(spend) AS DECIMAL(38, 2)) AS total_spend,
       max(CASE WHEN rn = 1 THEN item_id END) AS top_item,
       CAST(max(CASE WHEN rn = 1 THEN spend END) AS DECIMAL(28, 2)) AS top_item_spend,
       CAST(max(CASE WHEN rn = 1 THEN spend END) AS DOUBLE) / NULLIF(CAST(sum(spend) AS DOUBLE), 0)
         AS top_item_share
FROM r GROUP BY customer_id
"""


def _usual_amounts(valid: DataFrame) -> DataFrame:
    """Exact median of each customer's amounts above zero.

    Amounts are counted in narrow ranges first (about 0.3% wide), and only the
    range that holds the middle is put in order: no task sorts all amounts of a
    customer."""
    amounts = (valid.where(F.col("amount") > 0).groupBy("customer_id", "amount")
               .agg(F.count(F.lit(1)).alias("n"))
               .withColumn("_range", F.floor(F.log2(F.col("amount").cast("double") * 100) * 256)))
    customer = Window.partitionBy("customer_id")
    ranges = (amounts.groupBy("customer_id", "_range").agg(F.sum("n").alias("_in"))
              .withColumn("_upto", F.sum("_in").over(customer.orderBy("_range")))
              .withColumn("_all", F.sum("_in").over(customer))
              .withColumn("_low", F.floor((F.col("_all") + 1) / 2))
              .withColumn("_high", F.floor(F.col("_all") / 2) + 1)
              .withColumn("_before", F.col("_upto") - F.col("_in"))
              .where((F.col("_upto") >= F.col("_low")) & (F.col("_before") < F.col("_high"))))
    in_range = Window.partitionBy("customer_id", "_range").orderBy("amount")
    middle = (amounts.join(ranges.select("customer_id", "_range", "_before", "_low", "_high"),
                           ["customer_id", "_range"])
              .withColumn("_at", F.col("_before") + F.sum("n").over(in_range))
              .where((F.col("_at") >= F.col("_low")) & (F.col("_at") - F.col("n") < F.col("_high"))))
    value = F.col("amount").cast("double")
    return middle.groupBy("customer_id").agg(((F.min(value) + F.max(value)) / 2).alias("usual_amount"))


def purchase_outliers(valid: DataFrame, factor: float = 100.0) -> DataFrame:
    """Purchases over ``factor`` times what their customer usually pays (the
    median of the amounts above zero), as a misplaced decimal point gives."""
    stored = stage(valid, "checked-purchases")
    amount = F.col("amount").cast("double")
    return (stored.join(_usual_amounts(stored), "customer_id")
            .where(amount > factor * F.col("usual_amount"))
            .select("customer_id", "item_id", "amount", "usual_amount",
                    (amount / F.col("usual_amount")).alias("ratio")))


PURCHASE_OUTLIERS_SQL = f"""
WITH {VALID_PURCHASES_CTE},
u AS (SELECT customer_id, median(CAST(amount AS DOUBLE)) AS usual_amount
      FROM valid_purchases WHERE amount > 0 GROUP BY customer_id)
SELECT customer_id, item_id, amount, usual_amount, CAST(amount AS DOUBLE) / usual_amount AS ratio
FROM valid_purchases JOIN u USING (customer_id) WHERE CAST(amount AS DOUBLE) > 100 * usual_amount
"""
