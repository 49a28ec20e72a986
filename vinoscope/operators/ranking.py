"""Global ranks, running sums and exact quantiles without a single-partition window.

A window ordered over a whole table runs in one task. Instead, Spark range-partitions
the rows by the order, each partition is ranked and summed by its own window, and the
partition totals (one row per partition) are prefix-summed and broadcast back as offsets.
The number of partitions follows the session's shuffle settings, and no split point
enters the plan. Running sums are exact decimals, so the result does not depend on how
the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinoscope.session import materialize

SUM_TYPE = "decimal(38,12)"

OrderSpec = Sequence[tuple[str, bool]]  # (column, ascending)


def _order_exprs(order: OrderSpec) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def global_running(df: DataFrame, order: OrderSpec, sum_cols: Sequence[str] = (),
                   partitions: int | None = None) -> DataFrame:
    """Add ``row_index`` (1-based global position in ``order``), ``row_count``, ``run_<c>`` and ``total_<c>``.

    ``run_<c>`` is the inclusive running sum of ``c`` in that order and ``total_<c>``
    its sum over all rows, both exact decimals. The order should end with a unique key
    so that it is total. ``partitions`` defaults to the session's shuffle partitions.
    The range-partitioned rows are checkpointed: their windows and their totals both
    read them.
    """
    keys = _order_exprs(order)
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = materialize(ranged.withColumn("__part", F.spark_partition_id()))
    w = Window.partitionBy("__part").orderBy(*keys)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__rn", F.row_number().over(w))
    for c in sum_cols:
        local = local.withColumn(f"__run_{c}", F.sum(F.col(c).cast(SUM_TYPE)).over(running))
    totals = ranged.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(F.col(c).cast(SUM_TYPE)).alias(f"__tot_{c}") for c in sum_cols])
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "__part",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        F.sum("__n").over(everything).alias("row_count"),
        *[F.coalesce(F.sum(f"__tot_{c}").over(before), F.lit(0)).cast(SUM_TYPE).alias(f"__off_{c}") for c in sum_cols],
        *[F.sum(f"__tot_{c}").over(everything).cast(SUM_TYPE).alias(f"total_{c}") for c in sum_cols])
    # One row per partition: the offsets table is bounded by the partition count.
    out = local.join(F.broadcast(offsets), "__part")
    out = out.withColumn("row_index", F.col("__rn") + F.col("__off_n"))
    for c in sum_cols:
        out = out.withColumn(f"run_{c}", F.col(f"__run_{c}") + F.col(f"__off_{c}"))
    return out.drop("__part", "__rn", "__off_n", *[f"__run_{c}" for c in sum_cols],
                    *[f"__off_{c}" for c in sum_cols])


def value_ranks(df: DataFrame, col: str, by: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL values of ``col`` per group with their counts and positions.

    Columns: ``by..., value, cnt, before`` (rows of the group sorting before the
    value) and ``n`` (non-NULL rows of the group). Heavy ties collapse into one
    row per value before any ordering work.
    """
    vals = (df.filter(F.col(col).isNotNull()).groupBy(*by, F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    ranked = global_running(vals, [(b, True) for b in by] + [("value", True)], ["cnt"], partitions)
    ranked = ranked.withColumn("__cum_before", F.col("run_cnt") - F.col("cnt"))
    if by:
        starts = ranked.groupBy(*by).agg(F.min("__cum_before").alias("__start"), F.sum("cnt").alias("n"))
        ranked = ranked.join(starts, list(by))
    else:
        ranked = ranked.withColumns({"__start": F.lit(0), "n": F.col("total_cnt")})
    return ranked.select(*by, "value", "cnt", (F.col("__cum_before") - F.col("__start")).cast("bigint")
                         .alias("before"), F.col("n").cast("bigint").alias("n"))


def exact_quantiles(df: DataFrame, col: str, probs: dict[str, float], by: Sequence[str] = (),
                    method: str = "distributed", partitions: int | None = None) -> DataFrame:
    """Quantiles by linear interpolation at position ``p * (n - 1)`` of the sorted non-NULL values.

    ``method="distributed"`` ranks distinct values with :func:`value_ranks` and
    never holds a group's values in one task; ``method="buffer"`` uses Spark's
    ``percentile``, which keeps each group's distinct values in memory and suits
    columns of bounded cardinality such as prices. One row per group with one
    column per entry of ``probs`` (NULL for a group with no values) and ``n``.
    """
    if method == "buffer":
        aggs = [F.percentile(F.col(col), p).alias(name) for name, p in probs.items()]
        return df.groupBy(*by).agg(*aggs, F.count(F.col(col)).alias("n"))
    if method != "distributed":
        raise ValueError(f"unknown quantile method {method!r}")
    ranked = value_ranks(df, col, by, partitions)

    def covers(idx: Column) -> Column:
        return (F.col("before") <= idx) & (idx < F.col("before") + F.col("cnt"))

    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when(covers(lo), F.col("value"))).alias(f"__lo_{name}"),
                 F.max(F.when(covers(hi), F.col("value"))).alias(f"__hi_{name}"),
                 F.max(pos - lo).alias(f"__fr_{name}")]
    agg = ranked.groupBy(*by).agg(*aggs, F.max("n").alias("n"))
    cols = [F.col(f"__lo_{name}") + F.col(f"__fr_{name}") * (F.col(f"__hi_{name}") - F.col(f"__lo_{name}"))
            for name in probs]
    return agg.select(*by, *[c.alias(name) for c, name in zip(cols, probs)], "n")


def top_k(df: DataFrame, by: str, k: int, key: str, ascending: bool = False,
          position: str = "position") -> DataFrame:
    """First ``k`` rows by ``by`` (missing values last), ties by ``key``, with a 1-based position.

    Planned as a TakeOrderedAndProject: each partition keeps its own top k
    before a k-row merge, so no full sort or shuffle of the input happens.
    """
    order = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    top = df.orderBy(order, F.col(key).asc()).limit(k)
    w = Window.orderBy(order, F.col(key).asc())
    return top.withColumn(position, F.row_number().over(w))


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: OrderSpec, position: str = "position",
                       group_size: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``position`` within each group in ``order``, and optionally the group's size.

    Built on the global ranking with the group columns leading the order, so a
    large group is spread over several partitions instead of one window task.
    Group columns must be non-NULL; the order should end with a unique key.
    """
    ranked = global_running(df, [(g, True) for g in groups] + list(order), (), partitions)
    stats = ranked.groupBy(*groups).agg(F.min("row_index").alias("__start"), F.count(F.lit(1)).alias("__size"))
    out = ranked.join(stats, list(groups)).withColumn(position, F.col("row_index") - F.col("__start") + 1)
    if group_size:
        out = out.withColumn(group_size, F.col("__size"))
    return out.drop("row_index", "row_count", "__start", "__size")
