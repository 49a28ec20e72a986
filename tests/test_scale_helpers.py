"""Properties of the distributed helpers: results do not depend on bucketing or partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vinoscope.operators import detect, joins
from vinoscope.operators.concentration import concentration, pareto_curve
from vinoscope.operators.joins import JoinCardinalityError, checked_join, skew_tolerant_left_join
from vinoscope.operators.ranking import exact_quantiles, global_running, rank_within_groups, value_ranks


def _values(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    # Many ties on purpose: values drawn from a small set.
    vals = rng.integers(0, 50, size=n).astype(float)
    return spark.createDataFrame([(i, float(v), int(i % 7)) for i, v in enumerate(vals)], "k bigint, v double, g int")


def test_running_sums_same_for_any_bucketing(spark):
    df = _values(spark)
    one = {r.k: (r.row_index, r.run_v) for r in global_running(df, [("v", False), ("k", True)], ["v"]).collect()}
    many = {r.k: (r.row_index, r.run_v) for r in
            global_running(df.repartition(5), [("v", False), ("k", True)], ["v"], partitions=30).collect()}
    assert one == many
    assert sorted(i for i, _ in one.values()) == list(range(1, 3001))


def test_quantiles_distributed_equal_exact(spark):
    df = _values(spark)
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "p95": 0.95}
    a = {r.g: r for r in exact_quantiles(df, "v", probs, by=["g"], partitions=15).collect()}
    b = {r.g: r for r in exact_quantiles(df, "v", probs, by=["g"], method="buffer").collect()}
    for g in a:
        for name in probs:
            assert a[g][name] == pytest.approx(b[g][name])


def test_value_ranks_average_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,)], "v double")
    got = {r.value: r.before + (r.cnt + 1) / 2 for r in value_ranks(df, "v").collect()}
    assert got == {1.0: 1.0, 2.0: 2.5, 3.0: 4.0}


def test_rank_within_groups_across_buckets(spark):
    df = _values(spark)
    got = rank_within_groups(df, ["g"], [("v", True), ("k", True)], partitions=20).collect()
    for g in range(7):
        rows = sorted((r for r in got if r.g == g), key=lambda r: (r.v, r.k))
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_pareto_known_answers(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 50.0), (3, 30.0), (4, 20.0), (5, 0.0), (6, None)],
                               "product_id int, net_revenue double")
    curve = pareto_curve(df).orderBy("rank").collect()
    assert curve[0].share == 0.5 and curve[-1].cumulative_share == 1.0 and len(curve) == 4
    ten = spark.createDataFrame([(i, 10.0) for i in range(10)], "product_id int, net_revenue double")
    assert concentration(pareto_curve(ten)).collect()[0].k == 8
    flat = spark.createDataFrame([(i, 10.0) for i in range(100)], "product_id int, net_revenue double")
    assert concentration(pareto_curve(flat)).collect()[0].label == "dispersion"
    skew = spark.createDataFrame([(i, 1000.0 if i < 5 else 1.0) for i in range(100)],
                                 "product_id int, net_revenue double")
    assert concentration(pareto_curve(skew)).collect()[0].label == "concentration"
    empty = spark.createDataFrame([], "product_id int, net_revenue double")
    row = concentration(pareto_curve(empty)).collect()[0]
    assert row.k == 0 and row.n == 0 and row.share is None and row.label is None


def test_checked_join_names_offending_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "product_id bigint, x string")
    right = spark.createDataFrame([(1, "W1"), (3, "W3"), (3, "W4")], "product_id bigint, id_web string")
    with pytest.raises(JoinCardinalityError) as err:
        checked_join(left, right, "product_id", left_label="erp", right_label="links")
    assert "'2'" in str(err.value) and "'3'" in str(err.value)
    ok = checked_join(left.dropDuplicates(["product_id"]), right.dropDuplicates(["product_id"]), "product_id")
    assert ok.count() == 2


def test_skew_tolerant_left_join_equals_left_join(spark):
    # One key holds most right rows, as a picture gallery does in the web export.
    left = spark.createDataFrame([(i, f"W{i % 5}" if i % 4 else None) for i in range(40)], "pid int, id_web string")
    right = spark.createDataFrame([("W1", j) for j in range(300)] + [("W2", 1), ("W9", 2), (None, 3)],
                                  "sku string, n int")
    got = sorted(skew_tolerant_left_join(left, right, "id_web", "sku").collect())
    want = sorted(left.join(right, left.id_web == right.sku, "left").collect())
    assert got == want


def test_many_keys_are_checked_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_KEYS", 50)
    keys = spark.range(1000).select(F.col("id").alias("key"))
    assert joins.spread(keys).rdd.getNumPartitions() == 21
    joins.assert_unique([(keys, "key", "left"), (keys, "key", "right")])
    with pytest.raises(joins.JoinCardinalityError, match="right: 1 repeated keys, e.g. '7'"):
        joins.assert_unique([(keys, "key", "left"), (keys.union(keys.filter("key = 7")), "key", "right")])


def test_group_quantile_is_exact_though_few_values_are_ranked(spark, monkeypatch):
    monkeypatch.setattr(detect, "BRACKET", 100)
    ranked = []
    monkeypatch.setattr(detect, "exact_quantiles", lambda df, *args, **kwargs: ranked.append(df) or exact_quantiles(df, *args, **kwargs))
    rows = spark.range(40_000).select(
        (F.col("id") % 4).alias("g"),
        F.when(F.col("id") % 11 > 0, F.when(F.col("id") % 4 == 2, F.lit(1.5)).otherwise(F.pmod(F.hash("id"), F.lit(10**6)) / 7)).alias("v"))
    few = spark.createDataFrame([(9, 1.0), (9, 2.0), (9, None), (10, None)], "g long, v double")
    df = rows.union(few)
    for p in (0.0, 0.3, 0.95, 1.0):
        got = {r.g: r.q for r in detect.group_quantile(df, "v", p, "q", ["g"]).collect()}
        want = {r.g: r.q for r in df.filter("v IS NOT NULL").groupBy("g").agg(F.percentile("v", p).alias("q")).collect()}
        assert got == pytest.approx(want, rel=1e-12) and len(got) == 5
        assert ranked[-1].select("g", "v").distinct().count() < 4_000
