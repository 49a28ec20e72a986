"""Acceptance, repair and what-if jobs against their SQL, with known answers and planted faults."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from vinoscope.operators import catalog as cat
from vinoscope.operators import reports, spelling, stats, what_if
from vinoscope.operators.clean import clean_erp, correction_register
from vinoscope.plans import review_jobs as vj

JOBS = ["repair_product_links", "price_error_hypotheses", "web_sale_flag_conflicts", "assumption_sensitivity",
        "acceptance_report", "catalog_drift", "harmonise_families"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, mid_dir, name):
    assert_same(getattr(vj, f"{name}_job")(spark, mid_dir), getattr(vj, f"{name.upper()}_SQL"), mid_dir, rel=1e-7)


def test_links_change_only_where_they_missed(spark):
    skus = spark.createDataFrame([("123",), (" 7",), ("7",), ("BX-1",)], "sku string")
    ids = ["123.0", " 123", "123", " 7", "BX-1.0", "bx-1", "999.0", None, " 123.0 ", "123.0"]
    links = spark.createDataFrame(list(enumerate(ids)), "product_id long, id_web string")
    repaired = spelling.repair_links(links, skus)
    found = {r.product_id: r.repaired_id_web for r in repaired.collect()}
    assert found == dict(enumerate(["123", "123", "123", " 7", "BX-1.0", "bx-1", "999.0", None, "123", "123"]))
    again = spelling.repair_links(repaired.select("product_id", F.col("repaired_id_web").alias("id_web")), skus)
    assert again.filter("repaired").count() == 0
    gain = spelling.repair_gain(repaired, skus, spark.range(9).withColumnRenamed("id", "product_id")).first()
    assert tuple(gain) == (2, 5, 3)


def test_families_take_their_commonest_spelling(spark):
    types = ["rosé wine"] * 9 + ["Rosé  wine", "rose wine", "rosé wine ", "gin", "GIN", " ", None]
    values = spark.createDataFrame([(t,) for t in types], "kind string")
    found = {r.kind: (r.family, r.products) for r in spelling.harmonise(values, "kind").collect()}
    assert {found[t][0] for t in types[:12]} == {types[0]} and found[types[0]][1] == 9
    assert found["gin"] == ("GIN", 1) and found[" "] == (None, 1) and len(found) == 7


def _catalog(spark, rows):
    base = spark.createDataFrame(rows, "product_id bigint, price double, purchase_price double, stock_quantity bigint, total_sales double")
    return cat.add_kpis(base.withColumns({"sku": F.lit("s"), "negative_price": F.lit(False)}))


def test_slips_behind_a_price(spark):
    found = what_if.price_hypotheses(_catalog(spark, [(1, 12.65, 77.48, 1, 1.0), (2, 0.5, 3.0, 1, 1.0), (3, 5.0, 0.0, 1, 1.0)])).collect()
    assert [(r.product_id, r.slip, r.suggested_price) for r in found] == [(1, "over_10", 126.5), (2, "over_10", 5.0), (2, "digit_swap", 5.0)]
    assert found[0].coefficient == pytest.approx(1.36, abs=0.01)


def test_drift_of_any_two_catalogs(spark):
    a = _catalog(spark, [(i, float(i), 1.0, None, 1.0) for i in range(10)])
    b = _catalog(spark, [(i + 50, float(i + 5), 1.0, 3, 1.0) for i in range(10)])
    one, two = ({r.measure: r for r in what_if.drift(*pair).collect()} for pair in ((a, b), (b, a)))
    assert one["price"].distance == two["price"].distance == 0.5 and one["purchase_price"].distance == 0
    assert one["stock_quantity"].distance is None and one["stock_quantity"].earlier_missing == two["stock_quantity"].later_missing == 10


def test_wider_bounds_flag_less(spark, small_dir):
    rows = {(r.ratio_min, r.ratio_max): r for r in vj.calibrate_ratio_bounds_job(spark, small_dir, seeds=3).collect()}
    assert len(rows) == 16
    for (low, high), r in rows.items():
        for other in (rows.get((vj.RATIO_MINS[min(3, vj.RATIO_MINS.index(low) + 1)], high)), rows.get((low, vj.RATIO_MAXS[max(0, vj.RATIO_MAXS.index(high) - 1)]))):
            assert other.flagged >= r.flagged and other.mean_recall >= r.mean_recall and other.mean_fp >= r.mean_fp


def test_reports_without_listed_products(spark):
    none = _catalog(spark, [(1, 1.0, 1.0, 1, 1.0)]).filter("product_id = 0")
    assert {r.method: (r.products_over, r.median_months) for r in reports.coverage_comparison(none).collect()} == {
        "annualised": (0, None), "monthly": (0, None)}
    assert stats.histogram(none, F.col("price")).count() == 0
