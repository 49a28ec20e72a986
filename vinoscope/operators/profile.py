"""Profiling of raw tables: column profiles, frequencies, duplicates and missing patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: type, rows, non-NULL and NULL counts, from one aggregate."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(cols)])
    items = F.array(*[F.struct(
        F.lit(i + 1).alias("column_position"), F.lit(c).alias("column_name"),
        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"), F.col("__rows").alias("rows"),
        F.col(f"__nn_{i}").alias("non_null"), (F.col("__rows") - F.col(f"__nn_{i}")).alias("nulls"))
        for i, c in enumerate(cols)])
    return wide.select(F.inline(items))


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
              .orderBy(F.col(count_name).desc(), F.col(col)))


def duplicate_count(df: DataFrame, key: str) -> Column:
    """Aggregate expression: rows beyond the first per key value, NULL counting as one value."""
    return (F.count(F.lit(1)) - F.count_distinct(F.col(key))
            - F.when(F.count_if(F.col(key).isNull()) > 0, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def duplicate_counts(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per ``(table_name, df, key_column)`` with its extra rows."""
    parts = [df.agg(duplicate_count(df, key).alias("extra_rows"))
               .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "extra_rows")
             for name, df, key in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_patterns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row counts per combination of missing columns."""
    flags = [F.col(c).isNull().alias(f"{c}_missing") for c in cols]
    return df.groupBy(*flags).agg(F.count(F.lit(1)).alias("rows"))


def inspect(df: DataFrame, where: Column, cols: Sequence[str] | None = None, n: int | None = None) -> DataFrame:
    """Rows matching ``where``, optionally projected and previewed."""
    out = df.filter(where)
    if cols:
        out = out.select(*cols)
    if n is not None:
        out = out.limit(n)
    return out
