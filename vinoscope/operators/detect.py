"""Price-error detectors. Each adds a non-NULL boolean flag column.

Every detector takes ``by``: statistics are fitted per group, so one job serves
many seeds or families. Group statistics have one row per group and are joined
back to the rows, which need no shuffle for it unless there are very many groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinoscope.functions import kpi
from vinoscope.operators.ranking import exact_quantiles
from vinoscope.session import materialize

LOG_FLOOR = 0.01
#: Groups up to which their statistics are broadcast.
BROADCAST_GROUPS = 10_000
#: Relative accuracy of the approximate quantiles between which an exact one is looked for.
BRACKET = 10_000


def join_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach group statistics; a NULL group value is a group of its own."""
    if by:
        # Before they are computed, Spark takes them for as large as the rows and would shuffle both.
        stats = materialize(stats)
        stats = F.broadcast(stats) if stats.count() <= BROADCAST_GROUPS else stats
        renamed = stats.select(*[F.col(c).alias(f"__by_{c}") for c in by],
                               *[c for c in stats.columns if c not in by])
        cond = [df[c].eqNullSafe(renamed[f"__by_{c}"]) for c in by]
        return df.join(renamed, cond, "left").drop(*[f"__by_{c}" for c in by])
    # A single row of statistics.
    return df.join(F.broadcast(stats.withColumn("__g", F.lit(0))), F.lit(0) == F.col("__g"), "left").drop("__g")


def group_quantile(df: DataFrame, col: str, p: float, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact quantile of ``col`` per group, for rows that can be read twice.

    Approximate quantiles on both sides enclose it. Values beyond them count as equal to them, which leaves few
    distinct values to rank. Groups too small for the approximation are ranked whole.
    """
    around = F.percentile_approx(col, [max(0.0, p - 3 / BRACKET), min(1.0, p + 3 / BRACKET)], BRACKET)
    ends = df.groupBy(*by).agg(F.when(F.count(col) > 10 * BRACKET, around).alias("__ends"))
    near = F.when(F.col(col).isNotNull(), F.greatest(F.get("__ends", F.lit(0)), F.least(col, F.get("__ends", F.lit(1)))))
    enclosed = join_stats(df.select(*by, col), ends, by).select(*by, near.alias(col))
    return exact_quantiles(enclosed, col, {out: p}, by=by).drop("n")


def floored_log(x: Column, floor: float = LOG_FLOOR) -> Column:
    """``ln(max(x, floor))`` that keeps NULL as NULL (``greatest`` would not)."""
    return F.log(F.when(x < floor, F.lit(floor)).otherwise(x))


def zscore_flag(df: DataFrame, col: str | Column, threshold: float = 3.0, by: Sequence[str] = (),
                out: str = "flag") -> DataFrame:
    """``abs(x - mean) / s > threshold`` with the sample standard deviation.

    A NULL value or an undefined or zero deviation gives false.
    """
    x = F.col(col) if isinstance(col, str) else col
    tmp = df.withColumn("__x", x)
    stats = tmp.groupBy(*by).agg(F.avg("__x").alias("__mean"), F.stddev_samp("__x").alias("__sd"))
    j = join_stats(tmp, stats, by)
    z = F.try_divide(F.abs(F.col("__x") - F.col("__mean")), F.col("__sd"))
    flag = F.coalesce(F.when(F.col("__sd") > 0, z > threshold), F.lit(False))
    return j.withColumn(out, flag).drop("__x", "__mean", "__sd")


def log_zscore_flag(df: DataFrame, col: str, threshold: float = 3.0, by: Sequence[str] = (),
                    out: str = "flag") -> DataFrame:
    """The z-score rule on ``ln(max(x, 0.01))``."""
    return zscore_flag(df, floored_log(F.col(col)), threshold, by, out)


def iqr_fences(df: DataFrame, col: str, k: float = 1.5, by: Sequence[str] = (), method: str = "buffer",
               accuracy: int = 10000) -> DataFrame:
    """Per group ``fence_low = q1 - k*iqr`` and ``fence_high = q3 + k*iqr``.

    ``method``: ``"buffer"`` (exact, Spark's ``percentile``), ``"distributed"``
    (exact, rank-based, for unbounded cardinality) or ``"approx"``
    (``percentile_approx``, rank error at most ``n / accuracy``).
    """
    vals = df.filter(F.col(col).isNotNull())
    if method == "approx":
        q = vals.groupBy(*by).agg(F.percentile_approx(col, [0.25, 0.75], accuracy).alias("__q"))
        q = q.select(*by, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3"))
    else:
        q = exact_quantiles(vals, col, {"q1": 0.25, "q3": 0.75}, by=by, method=method).drop("n")
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, (F.col("q1") - k * iqr).alias("fence_low"), (F.col("q3") + k * iqr).alias("fence_high"))


def iqr_flag(df: DataFrame, col: str, k: float = 1.5, by: Sequence[str] = (), method: str = "buffer",
             out: str = "flag", keep_fences: bool = False) -> DataFrame:
    """Strictly outside the interquartile fences; a value on a fence is not flagged."""
    return flag_outside(df, col, iqr_fences(df, col, k, by, method), by, out, keep_fences)


def flag_outside(df: DataFrame, col: str, fences: DataFrame, by: Sequence[str] = (), out: str = "flag",
                 keep_fences: bool = False) -> DataFrame:
    """Flag values strictly outside given fences; a group without fences has no flags."""
    j = join_stats(df, fences, by)
    x = F.col(col)
    flag = F.coalesce((x < F.col("fence_low")) | (x > F.col("fence_high")), F.lit(False))
    j = j.withColumn(out, flag)
    return j if keep_fences else j.drop("fence_low", "fence_high")


def upper_outliers(df: DataFrame, col: str, threshold: float = 3.0, k: float = 1.5) -> DataFrame:
    """Earlier upper-side report: mean, std, lowest value with z > threshold, upper fence, rows above."""
    vals = df.filter(F.col(col).isNotNull()).select(F.col(col).alias("x"))
    moments = vals.agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    q = exact_quantiles(vals, "x", {"q1": 0.25, "q3": 0.75}, method="buffer").drop("n")
    # Moments and quartiles are single rows, also for a table without prices.
    stats = moments.join(q, F.lit(True))
    fence = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    z = F.try_divide(F.col("x") - F.col("mean"), F.col("std"))
    above = vals.join(F.broadcast(stats), F.lit(True)).agg(
        F.min(F.when(z > threshold, F.col("x"))).alias("min_price_z_over_3"),
        F.count_if(F.col("x") > fence).alias("rows_above"))
    return stats.join(above, F.lit(True)).select(
        "mean", "std", "min_price_z_over_3", "q1", "q3", fence.alias("upper_fence"), "rows_above")


FEATURE_NAMES = ["log_price", "log_cost", "price_to_cost", "log1p_units"]


def price_features(df: DataFrame, price: str = "price", cost: str = "purchase_price", units: str = "total_sales",
                   by: Sequence[str] = (), out: str = "features", unscaled: str | None = None) -> DataFrame:
    """Four standardised features per row; NULL array for a NULL price.

    Raw: ``ln(max(price, .01))``, ``ln(max(cost, .01))``, ``price / cost`` and
    ``ln(1 + units)`` with NULL or negative units as 0. Each is centred and
    divided by its population standard deviation over the group's rows with a
    price; a constant feature becomes 0. ``unscaled`` names a column for the raw features.
    """
    p, c = F.col(price), F.col(cost)
    u = F.when(F.col(units).isNull() | (F.col(units) < 0), F.lit(0.0)).otherwise(F.col(units))
    raw = {"log_price": floored_log(p), "log_cost": F.when(p.isNotNull(), floored_log(c)),
           "price_to_cost": F.when(p.isNotNull(), F.try_divide(p, c)),
           "log1p_units": F.when(p.isNotNull(), F.log1p(u))}
    tmp = df.withColumns({f"__f_{k}": v for k, v in raw.items()})
    stats = tmp.groupBy(*by).agg(*[a for k in raw for a in (F.avg(f"__f_{k}").alias(f"__m_{k}"),
                                                             F.stddev_pop(f"__f_{k}").alias(f"__s_{k}"))])
    j = join_stats(tmp, stats, by)
    z = [F.when(F.col(f"__s_{k}") > 0, (F.col(f"__f_{k}") - F.col(f"__m_{k}")) / F.col(f"__s_{k}"))
          .otherwise(F.lit(0.0)) for k in raw]
    feats = F.when(p.isNotNull(), F.array(*z))
    drop = [f"__{t}_{k}" for k in raw for t in ("f", "m", "s")]
    if unscaled:
        j = j.withColumn(unscaled, F.when(p.isNotNull(), F.array(*[F.col(f"__f_{k}") for k in raw])))
    return j.withColumn(out, feats).drop(*drop)


def gross_ratio_flag(df: DataFrame, price: str = "price", cost: str = "purchase_price",
                     lo: float = kpi.RATIO_LOW, hi: float = kpi.RATIO_HIGH, out: str = "flag") -> DataFrame:
    """The business rule on the VAT-included price: ``price / cost <= lo`` or ``> hi``."""
    return df.withColumn(out, kpi.ratio_flag(price, cost, lo, hi))
