"""Report, statistics, profiling and contract jobs against their SQL statements."""

from __future__ import annotations

from collections import Counter
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from vinoscope.operators import stats
from vinoscope.plans import stats_jobs as sj


def _pairs(module, names):
    return [(getattr(module, f"{n}_job"), getattr(module, f"{n.upper()}_SQL")) for n in names]


def test_coverage_bins_of_a_method_without_values(spark):
    df = spark.createDataFrame([("monthly", 60.0), ("annualised", None)], "method string, x double")
    got = stats.histogram(df, F.col("x"), bins=45, value_range=(0.0, 60.0), by="method",
                          groups=["monthly", "annualised"]).collect()
    assert len(got) == 90 and {(r.method, r.bin): r["count"] for r in got if r["count"]} == {("monthly", 45): 1}


def test_qq_points_and_line_of_a_normal_shape(spark):
    df = spark.createDataFrame([(i, 10.0 + 2.0 * NormalDist().inv_cdf((i + 0.5) / 1000)) for i in range(1000)],
                               "k int, v double")
    points = stats.qq_points(df, F.col("v"), "k", partitions=7)
    assert [r.position for r in points.orderBy("value").collect()] == list(range(1, 1001))
    line = stats.qq_line(points).collect()[0]
    assert line.slope == pytest.approx(2.0, rel=0.01) and line.intercept == pytest.approx(10.0, rel=0.01)


def test_correlation_gap_and_normality_by_group(spark):
    df = spark.createDataFrame([(i, float(i), float(i ** 5), float(-i), i % 2) for i in range(1, 101)],
                               "k int, a double, b double, c double, g int")
    cols = ["a", "b", "c"]
    gaps = stats.correlation_gaps(stats.pearson_matrix(df, cols), stats.spearman_matrix(df, cols), cols, k=9).collect()
    assert len(gaps) == 6 and {gaps[0].col_a, gaps[0].col_b} in ({"a", "b"}, {"b", "c"})
    assert all(abs(r.spearman) == pytest.approx(1.0) for r in gaps)
    got = stats.normality_test(df, {"a": F.col("a"), "b": F.col("b")}, "k", by=["g"], n=30).collect()
    assert len(got) == 4 and all(r.sample_rows == 30 for r in got)
    w = {(r.g, r.variable): r.w_statistic for r in got}
    assert all(w[g, "a"] > w[g, "b"] for g in (0, 1))


def test_normality_job_tests_each_family(spark, small_dir):
    got = sj.price_normality_test_job(spark, small_dir).collect()
    assert len({r.product_type for r in got}) > 1 and {r.variable for r in got} == {"net_price", "log_net_price"}
    assert all(1 <= r.sample_rows <= 500 for r in got)


def test_no_task_ranks_all_rows_of_a_frequent_value(spark):
    rows = spark.range(0, 8000, 1, 8).selectExpr("id", "'x' AS col", "if(id % 10 = 0, id, 0D) AS value")
    ranked = stats.average_ranks(rows, tasks=4).withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(r.task for r in ranked).values()) < 2000
    assert {r.id: r["rank"] for r in ranked} == {i: 3601.0 if i % 10 or not i else 7201.0 + i // 10 for i in range(8000)}
