"""Column formulas and small helpers against plain-Python statements."""

from __future__ import annotations

import os
import tempfile
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from vinoscope.functions import kpi
from vinoscope.functions.normal import filliben_position, norm_ppf, shapiro_wilk, with_norm_ppf
from vinoscope.sources.sinks import write_table


def test_norm_ppf_matches_python(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02, 0.075, 0.3, 0.5, 0.7, 0.925, 0.98, 0.999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(norm_ppf(F.col("p"))).collect()]
    staged = [r["z"] for r in with_norm_ppf(df, "p", "z").collect()]
    for p, g, h in zip(ps, got, staged):
        assert g == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)
        assert h == g


def test_filliben_positions(spark):
    df = spark.createDataFrame([(1, 4), (2, 4), (4, 4)], "i int, n int")
    got = [r[0] for r in df.select(filliben_position(F.col("i").cast("double"), F.col("n").cast("double"))).collect()]
    last = 0.5 ** 0.25
    assert got == pytest.approx([1 - last, (2 - 0.3175) / 4.365, last])


def test_shapiro_wilk_separates_normal_from_skewed():
    rng = np.random.default_rng(5)
    w_norm, p_norm = shapiro_wilk(rng.normal(size=400))
    w_exp, p_exp = shapiro_wilk(rng.exponential(size=400))
    assert 0.98 < w_norm <= 1.0 and p_norm > 0.01
    assert w_exp < 0.95 and p_exp < 1e-6
    w_small, p_small = shapiro_wilk(np.array([1.0, 2.0, 4.0, 10.0]))
    assert 0 < w_small < 1 and 0 <= p_small <= 1


def test_kpi_known_answers(spark):
    df = spark.createDataFrame([(120.0, 60.0, 100, 25.0), (120.0, 50.0, 500, 0.0), (80.0, 100.0, 0, 10.0)],
                               "price double, cost double, stock bigint, units double")
    rows = df.select(kpi.net_price("price").alias("net"),
                     kpi.margin_on_price_pct(kpi.net_price("price"), "cost").alias("mp"),
                     kpi.gross_price_margin_pct("price", "cost").alias("gm"),
                     kpi.months_of_stock("stock", "units").alias("mos"),
                     kpi.annualised_months_of_stock("stock", "units").alias("ann"),
                     kpi.net_revenue("price", "units").alias("rev")).collect()
    assert rows[0].net == pytest.approx(100.0) and rows[0].mp == pytest.approx(40.0)
    assert rows[0].gm == pytest.approx(50.0) and rows[0].mos == pytest.approx(4.0) and rows[0].ann == pytest.approx(48.0)
    assert rows[0].rev == pytest.approx(2500.0)
    assert rows[1].mos is None and rows[1].ann == 0.0
    assert rows[2].mos == 0.0
    flags = spark.createDataFrame([(60.0, 50.0), (600.0, 50.0), (24.0, 10.0), (270.0, 120.0), (63.0, 50.0),
                                   (180.0, 50.0), (None, 50.0), (10.0, 0.0)], "p double, c double")
    got = [r[0] for r in flags.select(kpi.price_suspect("p", "c")).collect()]
    assert got == [True, True, False, False, True, False, False, True]


def test_write_table_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, s string")
    for fmt in ["parquet", "csv", "json"]:
        path = write_table(df, os.path.join(tempfile.mkdtemp(prefix="sink-"), "t"), fmt)
        back = spark.read.schema(df.schema).option("header", "true").format(fmt).load(path)
        assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
