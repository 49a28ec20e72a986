"""Equi-joins with cardinality checks, coverage audits and a skew-tolerant left join.

Spark has no ``validate=`` on joins, so the checks run as a pre-pass: one
aggregate over the key columns of every checked side (column-pruned scans,
map-side partial counts), from which one summary row per side reaches the
driver. The join itself stays lazy and is planned by Catalyst and AQE, which
broadcast a side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Keys that one task counts, about, so that its memory does not grow with the tables.
TASK_KEYS = 500_000


class JoinCardinalityError(ValueError):
    """A join side repeats a key that must be unique."""


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, with their counts; a repeated NULL counts."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def spread(keys: DataFrame) -> DataFrame:
    """Deal equal rows to the same task, over more tasks than the session's shuffles have if the rows are many."""
    tasks = keys.count() // TASK_KEYS + 1
    usual = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartition(tasks, *keys.columns) if tasks > usual else keys


def assert_unique(sides: Sequence[tuple[DataFrame, str, str]]) -> None:
    """Fail if any ``(df, key, label)`` side repeats its key, naming offending keys.

    All sides are checked in one job: their keys are cast to text, tagged by
    side and counted together; only one summary row per side (how many keys
    repeat, the smallest and largest of them) reaches the driver.
    """
    tagged = [df.select(F.lit(label).alias("side"), F.col(key).cast("string").alias("key"))
              for df, key, label in sides]
    keys = spread(reduce(DataFrame.unionByName, tagged))
    summary = (repeated_keys(keys, ["side", "key"]).groupBy("side")
               .agg(F.count(F.lit(1)).alias("repeated"), F.min("key").alias("first"), F.max("key").alias("last"),
                    F.max("count").alias("most")).collect())
    if summary:
        detail = "; ".join(f"{r['side']}: {r['repeated']} repeated keys, e.g. {r['first']!r} and {r['last']!r} "
                           f"(up to {r['most']} rows)" for r in sorted(summary, key=lambda r: r["side"]))
        raise JoinCardinalityError(f"repeated join keys ({detail})")


def checked_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str | None = None,
                 validate: str | None = "one_to_one", how: str = "left",
                 left_label: str = "left", right_label: str = "right") -> DataFrame:
    """Left join that raises when a side repeats its key.

    ``validate``: ``"one_to_one"`` checks both sides, ``"many_to_one"`` the right
    side only (which also guarantees the left row count), ``None`` nothing, so
    repeated keys fan out. Both key columns are kept when their names differ.
    """
    right_on = right_on or left_on
    sides: list[tuple[DataFrame, str, str]] = []
    if validate == "one_to_one":
        sides = [(left, left_on, left_label), (right, right_on, right_label)]
    elif validate == "many_to_one":
        sides = [(right, right_on, right_label)]
    elif validate is not None:
        raise ValueError(f"unknown validate mode {validate!r}")
    if sides:
        assert_unique(sides)
    if left_on == right_on:
        return left.join(right, on=left_on, how=how)
    return left.join(right, left[left_on] == right[right_on], how)


def skew_tolerant_left_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left join for a right side whose keys may be heavily repeated.

    AQE can split a skewed partition on either side of an inner join but not the
    right side of a left join. The left join is therefore written as the inner
    join plus the left rows without a partner (an anti-join against the distinct
    right keys, which is small after map-side de-duplication).
    """
    right_cols = [c for c in right.columns if c not in left.columns]
    matched = left.join(right, left[left_on] == right[right_on], "inner")
    keys = right.select(F.col(right_on).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    lonely = left.join(keys, left[left_on] == keys["__k"], "left_anti")
    for name in right_cols:
        lonely = lonely.withColumn(name, F.lit(None).cast(right.schema[name].dataType))
    cols = left.columns + right_cols
    return matched.select(*cols).unionByName(lonely.select(*cols))


def join_coverage(catalog: DataFrame) -> DataFrame:
    """Products, without web id, without web match, matched, and the rate to 4 places."""
    agg = catalog.agg(
        F.count(F.lit(1)).alias("erp_products"),
        F.count_if(F.col("id_web").isNull()).alias("without_web_id"),
        F.count_if(F.col("sku").isNull()).alias("without_web_match"),
        F.count_if(F.col("sku").isNotNull()).alias("matched"),
    )
    return agg.withColumn("coverage_rate",
                          F.round(F.try_divide(F.col("matched").cast("double"), F.col("erp_products")), 4))


def join_funnel(catalog: DataFrame) -> DataFrame:
    """Three steps, products at each and the loss from the step before."""
    counts = catalog.agg(
        F.count(F.lit(1)).alias("erp"),
        F.count_if(F.col("id_web").isNotNull()).alias("with_web_id"),
        F.count_if(F.col("sku").isNotNull()).alias("matched"),
    )

    def step(order: int, name: str, products, lost):
        return F.struct(F.lit(order).alias("step_order"), F.lit(name).alias("step"),
                        products.alias("products"), lost.cast("bigint").alias("lost"))

    return counts.select(F.inline(F.array(
        step(1, "erp", F.col("erp"), F.lit(0)),
        step(2, "with_web_id", F.col("with_web_id"), F.col("erp") - F.col("with_web_id")),
        step(3, "matched", F.col("matched"), F.col("with_web_id") - F.col("matched")),
    )))


def unmatched(catalog: DataFrame) -> DataFrame:
    """Products with no web match and the reason: no web id, or an id that matches nothing."""
    return (catalog.filter(F.col("sku").isNull())
                   .withColumn("reason", F.when(F.col("id_web").isNull(), F.lit("no_web_id"))
                                          .otherwise(F.lit("web_id_not_found"))))


def unmatched_by_reason(catalog: DataFrame) -> DataFrame:
    """Count and stock value of unmatched products per reason."""
    return (unmatched(catalog).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("products"), F.sum("stock_value").alias("stock_value")))


def unmatched_web(web_products: DataFrame, links: DataFrame, erp: DataFrame) -> DataFrame:
    """Web rows whose ``sku`` no link of a known ERP product names, as exact text; repeated rows stay."""
    linked = links.join(erp.select("product_id"), "product_id", "left_semi").select(F.col("id_web").alias("sku"))
    return web_products.join(linked, "sku", "left_anti")


def listed(catalog: DataFrame) -> DataFrame:
    """Products with a web match, zero sales included: the base of most reports."""
    return catalog.filter(F.col("sku").isNotNull())
