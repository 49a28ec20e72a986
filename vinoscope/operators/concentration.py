"""Sales concentration: Pareto curve, the 80% count, top-n shares and Lorenz table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinoscope.operators.ranking import global_running


def pareto_curve(df: DataFrame, value: str = "net_revenue", key: str = "product_id",
                 partitions: int | None = None) -> DataFrame:
    """Rows with ``value > 0`` ranked descending (ties by key) with shares of the total.

    ``cumulative_share`` is the exact running sum divided once by the total, so
    the last one is 1 and the curve does not depend on partitioning.
    """
    pos = df.filter(F.col(value) > 0).select(F.col(key).alias(key), F.col(value).alias("value"))
    ranked = global_running(pos, [("value", False), (key, True)], ["value"], partitions)
    total = F.col("total_value").cast("double")
    return ranked.select(
        F.col("row_index").cast("bigint").alias("rank"), key, "value",
        (F.col("value") / total).alias("share"),
        (F.col("run_value").cast("double") / total).alias("cumulative_share"),
        (F.col("row_index") / F.col("row_count")).alias("rank_share"))


def concentration(curve: DataFrame, target: float = 0.80, cutoff: float = 0.30) -> DataFrame:
    """``k`` top items reaching ``target`` of the total, ``n`` items, ``k / n`` and a label.

    ``k = 1 + count(cumulative_share < target)``; an empty curve gives k = 0 and
    NULL share and label.
    """
    agg = curve.agg(F.count_if(F.col("cumulative_share") < target).alias("below"),
                    F.count(F.lit(1)).alias("n"))
    k = F.when(F.col("n") > 0, F.col("below") + 1).otherwise(F.lit(0)).cast("bigint")
    ratio = F.try_divide(k.cast("double"), F.col("n"))
    return agg.select(
        k.alias("k"), F.col("n").cast("bigint").alias("n"), F.round(ratio, 4).alias("share"),
        F.when(ratio <= cutoff, F.lit("concentration")).when(ratio.isNotNull(), F.lit("dispersion"))
         .alias("label"))


def top_share(df: DataFrame, value: str = "net_revenue", key: str = "product_id", n: int = 20) -> DataFrame:
    """Sum of the ``n`` largest values, the total, and their ratio (NULL for a zero total)."""
    vals = df.filter(F.col(value).isNotNull())
    top = vals.orderBy(F.col(value).desc(), F.col(key)).limit(n).agg(F.sum(value).alias("top_revenue"))
    total = vals.agg(F.sum(value).alias("total_revenue"))
    # Both sides are single rows.
    both = top.withColumn("__g", F.lit(0)).join(F.broadcast(total.withColumn("__g", F.lit(0))), "__g").drop("__g")
    return both.select("top_revenue", "total_revenue",
                       F.when(F.col("total_revenue") != 0, F.col("top_revenue") / F.col("total_revenue"))
                        .alias("share"))


def pareto_within_top(df: DataFrame, value: str, key: str = "product_id", n: int = 20,
                      target: float = 0.8) -> DataFrame:
    """Earlier reading inside the top ``n``: shares of their own total, ``count(cum <= target)``."""
    top = df.filter(F.col(value).isNotNull()).orderBy(F.col(value).desc(), F.col(key)).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(key)).rowsBetween(Window.unboundedPreceding, 0)
    # At most n rows: the window runs on the merged top-n only.
    cum = top.withColumn("__run", F.sum(value).over(w)).withColumn("__tot", F.sum(value).over(Window.partitionBy()))
    return cum.agg(
        F.max("__tot").alias("top_total"),
        F.count_if(F.col("__run") / F.col("__tot") <= target).alias("products_to_80"),
        F.count(F.lit(1)).alias("__m"),
    ).select("top_total", "products_to_80",
             F.try_divide(F.col("products_to_80").cast("double"), F.col("__m")).alias("share_of_top"))


def lorenz_table(curve: DataFrame, tail_share: float = 0.2, head_share: float = 0.8) -> DataFrame:
    """Observed curve beside equality and the 20/80 reference ``1 - (1 - x)^a``.

    ``a = ln(tail_share) / ln(head_share)``, so that x = 0.2 gives 0.8.
    """
    a = math.log(tail_share) / math.log(head_share)
    x = F.col("rank_share")
    return curve.select("rank", x.alias("x"), F.col("cumulative_share").alias("observed"),
                        x.alias("equality"), (F.lit(1.0) - F.pow(F.lit(1.0) - x, F.lit(a))).alias("reference_80_20"))
