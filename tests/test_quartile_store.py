"""Fences from stored sketches: rank error, repeated days, spans of days, and the daily job."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from vinoscope.operators.quartile_store import store_quartiles, stored_fences
from vinoscope.plans import detector_jobs as dj

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def rank(values, x):
    return np.searchsorted(np.sort(values), x) / len(values)


def test_fences_over_days(spark, tmp_path):
    rng = np.random.default_rng(3)
    store = str(tmp_path / "store")
    seen = {}
    for i, day in enumerate(DAYS):
        seen[day] = {f: rng.lognormal(i, 1, 20_000) for f in ("red", None)}
        rows = [(f, float(v)) for f, values in seen[day].items() for v in values] + [("red", None), ("empty", None), ("red", float("nan"))]
        df = spark.createDataFrame(rows, "family string, price double")
        store_quartiles(df, "price", ["family"], day, store)
        if i == 1:  # a repeated day counts once
            store_quartiles(df, "price", ["family"], day, store)
    for first, last, days in [(None, None, DAYS), (DAYS[1], None, DAYS[1:]), (DAYS[1], DAYS[1], DAYS[1:2])]:
        got = {r.family: r for r in stored_fences(spark, store, ["family"], first, last).collect()}
        assert set(got) == {"red", None}
        for family, r in got.items():
            values = np.concatenate([seen[d][family] for d in days])
            assert r.n == len(values)
            assert rank(values, r.q1) == pytest.approx(0.25, abs=0.01) and rank(values, r.q3) == pytest.approx(0.75, abs=0.01)
            assert r.fence_high == pytest.approx(r.q3 + 1.5 * (r.q3 - r.q1))
    assert stored_fences(spark, store, []).first().n == 120_000


def test_daily_job_adds_to_the_store(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    exact = {r.product_id: r for r in dj.family_iqr_flags_job(spark, small_dir).collect()}
    for day in DAYS[:2]:
        got = dj.stored_family_fences_job(spark, small_dir, store, day).collect()
        assert len(got) == len(exact)
        # Small families: sketched quartiles are values of the family, exact ones lie between two of them.
        assert sum(r.flag != exact[r.product_id].flag for r in got) <= 0.02 * len(got)
    n = stored_fences(spark, store, []).first().n
    assert n == 2 * sum(r.price is not None for r in got)
