"""Price fences from stored quartile sketches, so that old rows are never read again.

Each day's rows are summarised once: one KLL sketch per group, a few kilobytes whatever the
number of rows. Fences over any span of days come from merging the sketches of those days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Size parameter of the sketches. A quartile's rank is off by less than 0.5 % of the values, in 99 of 100 cases.
SKETCH_K = 800


def store_quartiles(df: DataFrame, col: str, by: Sequence[str], day: dt.date, store: str) -> None:
    """Summarise one day's non-NULL values of ``col`` per group and keep the sketches in the folder ``store``.

    Nothing in the store is changed or removed. A day that is stored again gets new sketches, and only its latest count, so
    a job can simply be repeated. NULL is a group of its own. NaN values are left out. A day without values adds nothing.
    """
    value = F.col(col).cast("double")
    sketches = df.filter(value.isNotNull() & ~F.isnan(value)).groupBy(*by).agg(
        F.kll_sketch_agg_double(value, F.lit(SKETCH_K)).alias("sketch"), F.count(F.lit(1)).alias("n"))
    sketches.withColumn("stored_at", F.current_timestamp()).coalesce(1).write.parquet(
        f"{store}/day={day.isoformat()}/run=r{uuid.uuid4().hex}")


def stored_fences(spark: SparkSession, store: str, by: Sequence[str], first: dt.date | None = None,
                  last: dt.date | None = None, k: float = 1.5) -> DataFrame:
    """Interquartile fences per group over the days from ``first`` to ``last``, both included; all days by default.

    ``by`` may be fewer columns than the sketches were made for. Returns ``by...``, ``n``, ``q1``, ``q3``, ``fence_low``
    and ``fence_high``. Only the sketches of the days asked for are read.
    """
    sketches = spark.read.parquet(store)
    day = F.col("day").cast("date")
    if first is not None:
        sketches = sketches.filter(day >= F.lit(first))
    if last is not None:
        sketches = sketches.filter(day <= F.lit(last))
    # One row per group and run of a day, so a day's window is small.
    latest = F.max("stored_at").over(Window.partitionBy("day"))
    merged = sketches.withColumn("__latest", latest).filter("stored_at = __latest").groupBy(*by).agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch"), F.sum("n").alias("n")).filter("n > 0")
    quartile = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    iqr = F.col("q3") - F.col("q1")
    return merged.select(*by, "n", quartile(0.25).alias("q1"), quartile(0.75).alias("q3")).select(
        *by, "n", "q1", "q3", (F.col("q1") - k * iqr).alias("fence_low"), (F.col("q3") + k * iqr).alias("fence_high"))
