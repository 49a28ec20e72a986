"""Catalog jobs against their SQL statements, plus the catalog's known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from vinoscope.operators import catalog as cat
from vinoscope.operators.joins import JoinCardinalityError
from vinoscope.plans import catalog_jobs as cj

PAIRS = [
    (cj.fix_price_sign_job, cj.FIX_PRICE_SIGN_SQL),
    (cj.clamp_stock_job, cj.CLAMP_STOCK_SQL),
    (cj.derive_stock_status_job, cj.DERIVE_STOCK_STATUS_SQL),
    (cj.status_mismatches_job, cj.STATUS_MISMATCHES_SQL),
    (cj.correction_register_job, cj.CORRECTION_REGISTER_SQL),
    (cj.clean_web_job, cj.CLEAN_WEB_RESULT_SQL),
    (cj.web_filter_audit_job, cj.WEB_FILTER_AUDIT_SQL),
    (cj.link_erp_checked_job, cj.LINK_ERP_CHECKED_SQL),
    (cj.attach_web_checked_job, cj.ATTACH_WEB_CHECKED_SQL),
    (cj.unchecked_join_fanout_job, cj.UNCHECKED_JOIN_FANOUT_SQL),
    (cj.join_coverage_job, cj.JOIN_COVERAGE_SQL),
    (cj.join_funnel_job, cj.JOIN_FUNNEL_SQL),
    (cj.unmatched_products_job, cj.UNMATCHED_PRODUCTS_SQL),
    (cj.unmatched_web_products_job, cj.UNMATCHED_WEB_PRODUCTS_SQL),
    (cj.unmatched_by_reason_job, cj.UNMATCHED_BY_REASON_SQL),
    (cj.listed_products_job, cj.LISTED_PRODUCTS_SQL),
    (cj.legacy_kpis_job, cj.LEGACY_KPIS_SQL),
    (cj.evaluation_base_job, cj.EVALUATION_BASE_SQL),
    (cj.headline_figures_job, cj.HEADLINE_FIGURES_SQL),
    (cj.stock_totals_job, cj.STOCK_TOTALS_SQL),
    (cj.build_catalog_job, cj.CATALOG_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql, mid_dir)


def test_repeated_keys_fail(spark, data_root):
    import os
    with pytest.raises(JoinCardinalityError, match="product_links"):
        cj.catalog_frame(spark, os.path.join(data_root, "odd"))


def _erp(spark, rows):
    return spark.createDataFrame(rows, "product_id bigint, onsale_web int, price double, stock_quantity bigint, "
                                       "stock_status string, purchase_price double")


def test_catalog_known_answers(spark):
    erp = _erp(spark, [(1, 1, 120.0, 100, "instock", 50.0), (2, 1, -60.0, -3, None, 50.0),
                       (3, 1, 12.65, 97, "instock", 77.48), (4, 1, 600.0, 0, "instock", 50.0),
                       (5, 1, 63.0, None, "outofstock", 50.0)])
    links = spark.createDataFrame([(1, "W1"), (2, "W2"), (3, "W3"), (4, None), (5, "W5.0")],
                                  "product_id bigint, id_web string")
    web = spark.createDataFrame([("W1", 25.0, "red wine", "product", "taxable"),
                                 ("W2", 0.0, "rose wine", "product", None),
                                 ("W3", 0.0, "red wine", "product", None),
                                 ("W1", None, None, "attachment", None),
                                 ("W5", 1.0, "gin", "product", None)],
                                "sku string, total_sales double, product_type string, post_type string, "
                                "tax_status string")
    build = cat.build_catalog(erp, web, links)
    rows = {r.product_id: r for r in build.catalog.collect()}
    assert rows[1].net_price == pytest.approx(100.0)
    assert rows[1].margin_on_price_pct == pytest.approx(50.0)
    assert rows[1].margin_on_cost_pct == pytest.approx(100.0)
    assert rows[1].months_of_stock == pytest.approx(4.0)
    assert rows[1].net_revenue == pytest.approx(2500.0)
    assert rows[2].price == 60.0 and rows[2].stock_quantity == 0 and rows[2].stock_status == "outofstock"
    assert rows[2].months_of_stock is None
    assert rows[3].margin_on_price_pct == pytest.approx(-635.1, abs=0.5)
    assert rows[4].sku is None and rows[4].price_suspect is True
    assert rows[5].sku is None and rows[5].stock_status == "instock"
    assert rows[5].price_suspect is True
    reg = {(r.product_id, r.field): r for r in build.register.collect()}
    assert reg[(2, "price")].after == "60.0"
    assert reg[(2, "stock_quantity")].after == "0"
    assert reg[(2, "stock_status")].before is None and reg[(2, "stock_status")].after == "outofstock"
    assert reg[(4, "stock_status")].after == "outofstock"
    assert [r.field_order for r in build.register.filter("product_id = 2").orderBy("field_order").collect()] \
        == [1, 2, 3]


def test_cleaning_idempotent(spark, mid_dir):
    once = cj.fix_price_sign_job(spark, mid_dir)
    twice = once.select("product_id", F.col("price").alias("price_before")).withColumn(
        "fixed", F.when(F.col("price_before") < 0, -F.col("price_before")).otherwise(F.col("price_before")))
    assert twice.filter(~F.col("fixed").eqNullSafe(F.col("price_before"))).count() == 0


def test_parameters_are_those_of_the_run(spark, small_dir):
    got = {r.parameter: r.value for r in cj.catalog_parameters_job(spark, small_dir).collect()}
    assert got == {"vat_rate": 0.20, "sales_months": 1.0, "ratio_min": 1.05, "ratio_max": 3.0}
