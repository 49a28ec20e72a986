"""Distribution statistics and correlation.

Moments and covariances are single aggregates with map-side partial results.
Order statistics (medians, quartiles, QQ positions, Spearman ranks) use the
range-partitioned global ranking of :mod:`vinoscope.operators.ranking`, never a window
over the whole table. The normality test draws a bounded, hash-chosen sample
per group and only that sample reaches Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinoscope.functions.hashing import seeded_rank
from vinoscope.functions.normal import filliben_position, shapiro_wilk, with_norm_ppf
from vinoscope.operators.ranking import exact_quantiles, global_running, value_ranks
from vinoscope.session import materialize, ship_library

#: Ranks of values that more than one row in so many has are broadcast: fewer than this number per column.
COMMON = 1000
#: Values that one task joins to their ranks, about.
TASK_ROWS = 500_000


def long_form(df: DataFrame, columns: dict[str, Column], name: str = "variable", value: str = "x",
              keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, named expression): ``keep..., name, value``."""
    items = F.array(*[F.struct(F.lit(k).alias(name), v.cast("double").alias(value)) for k, v in columns.items()])
    return df.select(*keep, F.inline(items))


def shape_stats(df: DataFrame, columns: dict[str, Column], by: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """Rows, mean, median, population skewness and excess kurtosis per variable.

    Skewness and kurtosis are NULL when the second central moment is 0.
    """
    lf = long_form(df, columns, keep=by).filter(F.col("x").isNotNull())
    keys = [*by, "variable"]
    moments = lf.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("x").alias("mean"),
        F.when(F.var_pop("x") > 0, F.skewness("x")).alias("skewness"),
        F.when(F.var_pop("x") > 0, F.kurtosis("x")).alias("excess_kurtosis"))
    med = exact_quantiles(lf, "x", {"median": 0.5}, by=keys, partitions=partitions).drop("n")
    return moments.join(med, keys, "left").select(*keys, "rows", "mean", "median", "skewness", "excess_kurtosis")


def normality_test(df: DataFrame, columns: dict[str, Column], key: str, by: Sequence[str] = (),
                   n: int = 500, seed: int = 42) -> DataFrame:
    """Shapiro-Wilk per group and variable on ``n`` rows chosen by a seeded hash of ``key``.

    The per-group top-n is planned as a window group limit, which keeps only n
    rows per group on each partition before the shuffle, so a large group never
    travels whole. Each task then tests at most ``n`` values.
    """
    ship_library()
    lf = long_form(df, columns, keep=[*by, key]).filter(F.col("x").isNotNull())
    keys = [*by, "variable"]
    w = Window.partitionBy(*keys).orderBy(seeded_rank(F.lit(seed), F.col(key)), F.col(key))
    sample = lf.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= n).drop("__r")
    schema = ", ".join([f"{c} {df.schema[c].dataType.simpleString()}" for c in by] +
                       ["variable string", "sample_rows bigint", "w_statistic double", "p_value double"])

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        w_stat, p = shapiro_wilk(pdf["x"].to_numpy())
        out = {c: [pdf[c].iloc[0]] for c in keys}
        out.update(sample_rows=[len(pdf)], w_statistic=[w_stat], p_value=[p])
        return pd.DataFrame(out)

    return sample.groupBy(*keys).applyInPandas(test, schema)


def qq_points(df: DataFrame, value: Column, key: str, partitions: int | None = None) -> DataFrame:
    """Sorted values against standard normal quantiles at Filliben positions."""
    vals = df.select(F.col(key), value.alias("value")).filter(F.col("value").isNotNull())
    ranked = global_running(vals, [("value", True), (key, True)], (), partitions)
    pos = filliben_position(F.col("row_index").cast("double"), F.col("row_count").cast("double"))
    out = with_norm_ppf(ranked.withColumn("__pos", pos), "__pos", "__z")
    return out.select(F.col("row_index").cast("bigint").alias("position"), "value",
                      F.when(F.col("row_count") == 1, F.lit(0.0)).otherwise(F.col("__z")).alias("theoretical"))


def qq_line(points: DataFrame) -> DataFrame:
    """Least-squares line of value on theoretical over positions ``n//4 < i <= 3n//4``."""
    n = points.agg(F.count(F.lit(1)).alias("__n"))
    mid = points.join(F.broadcast(n.withColumn("__g", F.lit(0))), F.lit(0) == F.col("__g")).filter(
        (F.col("position") > F.floor(F.col("__n") / 4)) & (F.col("position") <= F.floor(F.col("__n") * 3 / 4)))
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop("theoretical") > 0)
    return mid.agg(F.count(F.lit(1)).alias("points_used"),
                   F.when(ok, F.regr_slope("value", "theoretical")).alias("slope"),
                   F.when(ok, F.regr_intercept("value", "theoretical")).alias("intercept"))


def histogram(df: DataFrame, value: Column, bins: int = 45, value_range: tuple[float, float] | None = None,
              clip: float | None = None, by: str | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """Equal-width counts with the last bin closed; all bins returned, empty ones as 0.

    With a fixed ``value_range`` and ``by``, each of ``groups`` has its bins, also one
    without values.

    Without ``value_range`` the range is the data's minimum and maximum (widened
    by 0.5 each side when they are equal), and without any value there are no bins. ``clip`` caps values before counting.
    Values outside a fixed range are not counted.
    """
    x = value
    if clip is not None:
        x = F.when(x > clip, F.lit(float(clip))).otherwise(x)
    keys = [by] if by else []
    vals = df.select(*keys, x.cast("double").alias("x")).filter(F.col("x").isNotNull())
    if value_range is not None:
        lo, hi = map(float, value_range)
        vals = vals.filter(F.col("x").between(lo, hi))
        bounds = df.sparkSession.range(1).select(F.lit(lo).alias("__lo"), F.lit(hi).alias("__hi"))
        if by:
            bounds = bounds.withColumn(by, F.explode(F.array(*[F.lit(g) for g in groups])))
    else:
        stats = vals.groupBy(*keys).agg(F.min("x").alias("__min"), F.max("x").alias("__max")).filter("__min IS NOT NULL")
        same = F.col("__min") == F.col("__max")
        bounds = stats.select(*keys, F.when(same, F.col("__min") - 0.5).otherwise(F.col("__min")).alias("__lo"),
                              F.when(same, F.col("__max") + 0.5).otherwise(F.col("__max")).alias("__hi"))
    bounds = bounds.withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))
    joined = vals.join(bounds, keys) if by else vals.join(
        F.broadcast(bounds.withColumn("__g", F.lit(0))), F.lit(0) == F.col("__g"))
    b = F.least(F.floor((F.col("x") - F.col("__lo")) / F.col("__w")) + 1, F.lit(bins)).cast("int")
    counts = joined.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*keys, "__lo", "__w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(*keys, "bin", (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
                      (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def box_stats(df: DataFrame, value: str, by: Sequence[str], whisker: float = 1.5,
              quantile_method: str = "buffer") -> DataFrame:
    """Quartiles, whiskers at the last value within ``whisker`` IQR, and outlier counts per group."""
    vals = df.filter(F.col(value).isNotNull())
    q = exact_quantiles(vals, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by, method=quantile_method)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    # No broadcast hints: with a free ``by`` there may be many groups, and Spark knows their size at run time.
    joined = vals.join(q, list(by))
    lo_fence = F.col("q1") - whisker * F.col("iqr")
    hi_fence = F.col("q3") + whisker * F.col("iqr")
    whiskers = joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(F.col(value) >= lo_fence, F.col(value))).alias("lower_whisker"),
        F.max(F.when(F.col(value) <= hi_fence, F.col(value))).alias("upper_whisker"))
    outl = joined.join(whiskers.select(*by, "lower_whisker", "upper_whisker"), list(by)).groupBy(*by).agg(
        F.count_if((F.col(value) < F.col("lower_whisker")) | (F.col(value) > F.col("upper_whisker")))
         .alias("outliers"))
    return (whiskers.join(q.drop("n"), list(by)).join(outl, list(by))
            .select(*by, "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"))


def _pairs(cols: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(cols)) for j in range(len(cols))]


def pearson_matrix(df: DataFrame, cols: Sequence[str], missing: str = "complete",
                   out: str = "pearson", count_name: str = "complete_rows") -> DataFrame:
    """Ordered pairs with their Pearson correlation, in one aggregate.

    ``missing="complete"`` drops rows with any NULL first; ``"pairwise"`` uses,
    for each pair, the rows where both columns are present. Constant columns and
    fewer than two rows give NULL; the diagonal is 1 otherwise.
    """
    data = df.select(*[F.col(c).cast("double") for c in cols])
    if missing == "complete":
        return _pearson_complete(data.dropna(), cols, out, count_name)
    aggs = []
    for i, j in _pairs(cols):
        a, b = F.col(cols[i]), F.col(cols[j])
        both = a.isNotNull() & b.isNotNull()
        aa, bb = F.when(both, a), F.when(both, b)
        sa, sb = F.stddev_samp(aa), F.stddev_samp(bb)
        n = F.count_if(both)
        if i == j:
            r = F.when((n >= 2) & (sa > 0), F.lit(1.0))
        else:
            r = F.when((n >= 2) & (sa > 0) & (sb > 0), F.try_divide(F.covar_samp(aa, bb), sa * sb))
        aggs += [r.alias(f"__r_{i}_{j}"), n.alias(f"__n_{i}_{j}")]
    wide = data.agg(*aggs)
    items = F.array(*[F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                               F.col(f"__r_{i}_{j}").alias(out), F.col(f"__n_{i}_{j}").alias(count_name))
                      for i, j in _pairs(cols)])
    return wide.select(F.inline(items))


def _pearson_complete(data: DataFrame, cols: Sequence[str], out: str, count_name: str) -> DataFrame:
    """Pearson matrix of NULL-free rows: one deviation per column, one covariance per unordered pair."""
    n = len(cols)
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.stddev_samp(c).alias(f"__s_{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_samp(cols[i], cols[j]).alias(f"__c_{i}_{j}") for i in range(n) for j in range(i + 1, n)]
    wide = data.agg(*aggs)

    def corr(i: int, j: int) -> Column:
        if i == j:
            return F.when((F.col("__n") >= 2) & (F.col(f"__s_{i}") > 0), F.lit(1.0))
        a, b = min(i, j), max(i, j)
        ok = (F.col("__n") >= 2) & (F.col(f"__s_{a}") > 0) & (F.col(f"__s_{b}") > 0)
        return F.when(ok, F.try_divide(F.col(f"__c_{a}_{b}"), F.col(f"__s_{a}") * F.col(f"__s_{b}")))

    items = F.array(*[F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), corr(i, j).alias(out),
                               F.col("__n").alias(count_name)) for i, j in _pairs(cols)])
    return wide.select(F.inline(items))


def average_ranks(lf: DataFrame, tasks: int, partitions: int | None = None) -> DataFrame:
    """Replace ``value`` by its ``rank`` within ``col``, tied values taking the average of their ranks.

    Values of more than one row in ``COMMON`` are broadcast with their ranks, so no task gets all
    rows of a frequent value. The others meet their ranks in ``tasks`` tasks.
    """
    ranks = value_ranks(lf, "value", by=["col"], partitions=partitions).withColumn(
        "rank", F.col("before") + (F.col("cnt") + 1) / 2.0)
    common = F.broadcast(ranks.filter(F.col("cnt") * COMMON > F.col("n")).select("col", "value", "rank"))
    rare = lf.join(common, ["col", "value"], "left_anti").repartition(tasks, "col", "value")
    both = lf.join(common, ["col", "value"]).unionByName(rare.join(ranks.select("col", "value", "rank"), ["col", "value"]))
    return both.drop("value")


def spearman_matrix(df: DataFrame, cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Pearson correlation of average ranks, on rows complete in all columns.

    All columns are ranked in one pass: the complete rows get a stable row id
    and are checkpointed, unpivoted to (row, column, value), ranked per column
    over distinct values, and gathered to one row per input row. The number of
    tasks follows that of the rows, so that a task's memory does not grow with them.
    """
    data = materialize(df.select(*[F.col(c).cast("double") for c in cols]).dropna()
                       .withColumn("__rid", F.monotonically_increasing_id()))
    lf = long_form(data, {c: F.col(c) for c in cols}, name="col", value="value", keep=["__rid"])
    tasks = data.count() * len(cols) // TASK_ROWS + 1
    wide = average_ranks(lf, tasks, partitions).repartition(tasks, "__rid").groupBy("__rid").agg(
        *[F.max(F.when(F.col("col") == c, F.col("rank"))).alias(c) for c in cols])
    return pearson_matrix(wide, cols, "complete", out="spearman").drop("complete_rows")


def correlation_gaps(pearson: DataFrame, spearman: DataFrame, cols: Sequence[str], k: int = 4) -> DataFrame:
    """The ``k`` off-diagonal ordered pairs where Pearson and Spearman differ most."""
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    both = (pearson.select("col_a", "col_b", "pearson").join(spearman, ["col_a", "col_b"])
            .filter((F.col("col_a") != F.col("col_b")) & F.col("pearson").isNotNull() & F.col("spearman").isNotNull())
            .withColumn("gap", F.abs(F.col("pearson") - F.col("spearman"))))
    return (both.orderBy(F.col("gap").desc(), order[F.col("col_a")], order[F.col("col_b")]).limit(k)
                .select("col_a", "col_b", "pearson", "spearman", "gap"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, linear quartiles and max per column, in one pass.

    Quartiles use Spark's exact ``percentile``, which keeps the distinct values
    with their counts: suited to prices and stock levels, whose number of
    distinct values stays bounded as rows grow.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    items = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
        F.col(f"{c}__q")[0].alias("q1"), F.col(f"{c}__q")[1].alias("median"), F.col(f"{c}__q")[2].alias("q3"),
        F.col(f"{c}__max").alias("max")) for c in cols])
    return wide.select(F.inline(items))
