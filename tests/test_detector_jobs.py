"""Detector jobs: SQL statements where the result is fixed, laws and small NumPy versions elsewhere."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from vinoscope.operators import detect
from vinoscope.plans import detector_jobs as dj

PAIRS = [(getattr(dj, f"{n}_job"), getattr(dj, f"{n.upper()}_SQL")) for n in
         ["zscore_flags", "log_zscore_flags", "iqr_flags", "family_iqr_flags", "gross_ratio_flags",
          "upper_outlier_report", "inject_price_errors", "score_ratio_rule"]]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql, mid_dir, rel=1e-7)


def test_approx_iqr_within_bounds(spark, mid_dir):
    exact = dj.iqr_flags_job(spark, mid_dir).select("product_id", F.col("flag").alias("exact"))
    approx = dj.approx_iqr_flags_job(spark, mid_dir)
    fences = approx.select("fence_low", "fence_high").distinct().collect()
    assert len(fences) == 1
    base = dj.base_frame(spark, mid_dir)
    ex = detect.iqr_fences(base, "price").collect()[0]
    lo = sorted([ex.fence_low, fences[0].fence_low])
    hi = sorted([ex.fence_high, fences[0].fence_high])
    diff = approx.join(exact, "product_id").filter(F.col("flag") != F.col("exact")).collect()
    for r in diff:
        assert lo[0] <= r.price <= lo[1] or hi[0] <= r.price <= hi[1]


def test_gross_ratio_known_answers(spark):
    df = spark.createDataFrame([(1, 52.5, 50.0), (2, 60.0, 50.0), (3, 150.0, 50.0), (4, 600.0, 50.0),
                                (5, None, 50.0), (6, 10.0, 0.0)], "product_id int, price double, purchase_price double")
    got = {r.product_id: r.flag for r in detect.gross_ratio_flag(df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False, 6: True}


def test_price_features_known_answers(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, 0.0), (2, float(np.e ** 2), 1.0, -3.0), (3, None, 1.0, 5.0)],
                               "product_id int, price double, purchase_price double, total_sales double")
    got = {r.product_id: r.features for r in detect.price_features(df).collect()}
    assert got[1] == pytest.approx([-1, 0, -1, 0]) and got[2] == pytest.approx([1, 0, 1, 0]) and got[3] is None


def test_upper_outliers_without_prices(spark):
    row = detect.upper_outliers(spark.createDataFrame([(None,)], "price double"), "price").collect()
    assert len(row) == 1 and row[0].mean is None and row[0].rows_above == 0


def test_rows_meet_the_statistics_of_their_group_without_a_shuffle(spark):
    rows = spark.range(5_000_000).withColumn("g", F.when(F.col("id") % 3 > 0, F.col("id") % 3))
    joined = detect.join_stats(rows, rows.groupBy("g").agg(F.count(F.lit(1)).alias("n")), ["g"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {(r.g, r.n) for r in joined.select("g", "n").distinct().collect()} == {(None, 1666667), (1, 1666667), (2, 1666666)}
