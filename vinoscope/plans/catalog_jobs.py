"""Catalog jobs: cleaning, checked joins, coverage and the consolidated catalog.

Each ``*_job(spark, source_dir)`` reads the extracts of ``source_dir`` and returns
one result table. The ``*_SQL`` constants state the same results in plain SQL
over tables named like the extracts; the tests compare both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.functions import kpi
from vinoscope.operators import catalog as cat
from vinoscope.operators import clean, joins, reports
from vinoscope.operators.concentration import concentration, pareto_curve
from vinoscope.session import run_dir
from vinoscope.sources.extracts import read_extracts


def catalog_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The checked, lazily planned catalog of ``source_dir``."""
    ex = read_extracts(spark, source_dir)
    return cat.build_catalog(ex.erp, ex.web, ex.links).catalog


def write_catalog_outputs(build: cat.CatalogBuild, out_dir: str) -> dict[str, str]:
    """Write the catalog, register, web audit, coverage and parameters; overwrite on rerun."""
    paths = {name: os.path.join(out_dir, name) for name in
             ("catalog", "correction_register", "web_filter_audit", "join_coverage", "parameters")}
    build.catalog.write.mode("overwrite").parquet(paths["catalog"])
    written = build.catalog.sparkSession.read.parquet(paths["catalog"])
    build.register.write.mode("overwrite").parquet(paths["correction_register"])
    build.web_audit.coalesce(1).write.mode("overwrite").parquet(paths["web_filter_audit"])
    # Coverage is counted on the written catalog rather than by joining again.
    joins.join_coverage(written).coalesce(1).write.mode("overwrite").parquet(paths["join_coverage"])
    build.params_frame().coalesce(1).write.mode("overwrite").parquet(paths["parameters"])
    return paths


def build_catalog_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole catalog job: build, write every output, return the written catalog."""
    ex = read_extracts(spark, source_dir)
    build = cat.build_catalog(ex.erp, ex.web, ex.links)
    out_dir = out_dir or run_dir(spark, "catalog")
    paths = write_catalog_outputs(build, out_dir)
    return spark.read.parquet(paths["catalog"])


def catalog_parameters_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The settings that a catalog run recorded beside its catalog."""
    ex = read_extracts(spark, source_dir)
    paths = write_catalog_outputs(cat.build_catalog(ex.erp, ex.web, ex.links), out_dir or run_dir(spark, "catalog"))
    return spark.read.parquet(paths["parameters"])


# ---------------------------------------------------------------- cleaning


def fix_price_sign_job(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = read_extracts(spark, source_dir).erp
    return (erp.select("product_id", F.col("price").alias("price_before"))
               .withColumn("price", F.col("price_before")).transform(clean.fix_price_sign)
               .withColumn("corrected", F.coalesce(F.col("price_before") < 0, F.lit(False))))


def clamp_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = read_extracts(spark, source_dir).erp
    return (erp.select("product_id", F.col("stock_quantity").alias("stock_before"))
               .withColumn("stock_quantity", F.col("stock_before")).transform(clean.clamp_stock)
               .withColumn("corrected", F.coalesce(F.col("stock_before") < 0, F.lit(False))))


def derive_stock_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = read_extracts(spark, source_dir).erp
    return erp.transform(clean.derive_stock_status).select("product_id", "stock_quantity", "stock_status")


def status_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = read_extracts(spark, source_dir).erp
    return clean.status_mismatches(erp).select("product_id", "stock_quantity", "stock_status", "derived_status")


def correction_register_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.correction_register(read_extracts(spark, source_dir).erp)


def clean_web_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_web(read_extracts(spark, source_dir).web)


def web_filter_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.web_filter_audit(read_extracts(spark, source_dir).web)


# ---------------------------------------------------------------- joins


def link_erp_checked_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = read_extracts(spark, source_dir)
    return cat.link_erp(ex.erp, ex.links).select("product_id", "id_web")


def attach_web_checked_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = read_extracts(spark, source_dir)
    linked = cat.link_erp(ex.erp, ex.links).select("product_id", "id_web")
    return cat.attach_web(linked, clean.clean_web(ex.web)).select(
        "product_id", "id_web", "sku", "total_sales", "product_type")


def unmatched_web_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web products that no ERP product links to: what the web shop sells outside the catalog."""
    ex = read_extracts(spark, source_dir)
    products = ex.web.filter((F.col("post_type") == "product") & F.col("sku").isNotNull())
    return joins.unmatched_web(products, ex.links, ex.erp).select("sku", "product_type", "total_sales")


def unchecked_join_fanout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier unchecked joins to the raw export; repeated web keys multiply rows.

    The raw export concentrates rows on a few SKUs (picture galleries), so the
    second join is the skew-tolerant form of a left join.
    """
    ex = read_extracts(spark, source_dir)
    linked = cat.link_erp(ex.erp.select("product_id"), ex.links, validate=None)
    web = ex.web.select("sku", "post_type", "total_sales")
    return joins.skew_tolerant_left_join(linked, web, "id_web", "sku").select(
        "product_id", "id_web", "sku", "post_type", "total_sales")


def join_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.join_coverage(catalog_frame(spark, source_dir))


def join_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.join_funnel(catalog_frame(spark, source_dir))


def unmatched_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.unmatched(catalog_frame(spark, source_dir)).select("product_id", "id_web", "reason", "stock_value")


def unmatched_by_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.unmatched_by_reason(catalog_frame(spark, source_dir))


def listed_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.listed(catalog_frame(spark, source_dir)).select(
        "product_id", "sku", "product_type", "price", "purchase_price", "stock_quantity", "total_sales",
        "net_price", "net_revenue", "margin_on_price_pct", "months_of_stock", "stock_value", "price_suspect")


def legacy_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = catalog_frame(spark, source_dir)
    return c.select(
        "product_id",
        kpi.gross_revenue("price", "total_sales").alias("gross_revenue"),
        kpi.gross_price_margin_pct("price", "purchase_price").alias("gross_price_margin_pct"),
        kpi.annualised_months_of_stock("stock_quantity", "total_sales", "zero").alias("annualised_months_of_stock"))


def evaluation_base_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = read_extracts(spark, source_dir)
    return cat.evaluation_base(ex.erp, ex.web, ex.links)


def headline_figures(catalog: DataFrame) -> DataFrame:
    """Revenue, slow stock above 12 months and the 80% product count, in one row."""
    lst = joins.listed(catalog)
    money = lst.agg(
        F.sum(kpi.gross_revenue("price", "total_sales")).alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.count_if(F.col("months_of_stock") > 12).alias("products_over_12_months"),
        F.sum(F.when(F.col("months_of_stock") > 12, F.col("stock_value"))).alias("their_stock_value"))
    conc = concentration(pareto_curve(catalog)).select(
        F.col("n").alias("products_with_revenue"), F.col("k").alias("products_for_80_pct"))
    # Two single-row tables.
    return money.withColumn("__g", F.lit(0)).join(F.broadcast(conc.withColumn("__g", F.lit(0))), "__g").drop("__g")


def headline_figures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return headline_figures(catalog_frame(spark, source_dir))


def stock_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stock_totals(catalog_frame(spark, source_dir))


# ---------------------------------------------------------------- the same results in SQL

CLEAN_ERP_SQL = """
SELECT product_id, onsale_web,
       CASE WHEN price < 0 THEN -price ELSE price END AS price,
       CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END AS stock_quantity,
       CASE WHEN stock_quantity <= 0 THEN 'outofstock' ELSE 'instock' END AS stock_status,
       purchase_price
FROM erp_products
"""

CLEAN_WEB_SQL = """
SELECT CAST(sku AS VARCHAR) AS sku, total_sales, product_type
FROM web_export WHERE post_type = 'product' AND sku IS NOT NULL
"""

CATALOG_SQL = f"""
WITH e AS ({CLEAN_ERP_SQL}),
w AS ({CLEAN_WEB_SQL}),
j AS (
  SELECT e.*, l.id_web, w.sku, w.total_sales, w.product_type, e.price / 1.2 AS net_price
  FROM e LEFT JOIN product_links l ON e.product_id = l.product_id
         LEFT JOIN w ON l.id_web = w.sku)
SELECT product_id, onsale_web, price, stock_quantity, stock_status, purchase_price,
       id_web, sku, total_sales, product_type, net_price,
       net_price * total_sales AS net_revenue,
       (net_price - purchase_price) / NULLIF(net_price, 0) * 100 AS margin_on_price_pct,
       (net_price - purchase_price) / NULLIF(purchase_price, 0) * 100 AS margin_on_cost_pct,
       stock_quantity / NULLIF(total_sales / 1.0, 0) AS months_of_stock,
       stock_quantity * purchase_price AS stock_value,
       COALESCE(CASE WHEN purchase_price = 0 THEN price <> 0
                     ELSE net_price / purchase_price <= 1.05 OR net_price / purchase_price > 3.0 END,
                false) AS price_suspect
FROM j
"""


def with_catalog(body: str) -> str:
    """SQL over the catalog, available as the relation ``catalog``."""
    return f"WITH catalog AS ({CATALOG_SQL}) {body}"


FIX_PRICE_SIGN_SQL = """
SELECT product_id, price AS price_before, CASE WHEN price < 0 THEN -price ELSE price END AS price,
       COALESCE(price < 0, false) AS corrected FROM erp_products
"""

CLAMP_STOCK_SQL = """
SELECT product_id, stock_quantity AS stock_before,
       CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END AS stock_quantity,
       COALESCE(stock_quantity < 0, false) AS corrected FROM erp_products
"""

DERIVE_STOCK_STATUS_SQL = """
SELECT product_id, stock_quantity,
       CASE WHEN stock_quantity <= 0 THEN 'outofstock' ELSE 'instock' END AS stock_status FROM erp_products
"""

STATUS_MISMATCHES_SQL = """
SELECT * FROM (
  SELECT product_id, stock_quantity, stock_status,
         CASE WHEN stock_quantity <= 0 THEN 'outofstock' ELSE 'instock' END AS derived_status
  FROM erp_products) t
WHERE stock_status IS DISTINCT FROM derived_status
"""

CORRECTION_REGISTER_SQL = """
SELECT product_id, 1 AS field_order, 'price' AS field, CAST(price AS VARCHAR) AS before,
       CAST(-price AS VARCHAR) AS after, 'negative price' AS anomaly, 'absolute value (sign error)' AS treatment
FROM erp_products WHERE price < 0
UNION ALL
SELECT product_id, 2, 'stock_quantity', CAST(stock_quantity AS VARCHAR), '0', 'negative stock',
       'set to 0 (physical stock cannot be negative)'
FROM erp_products WHERE stock_quantity < 0
UNION ALL
SELECT product_id, 3, 'stock_status', stock_status,
       CASE WHEN stock_quantity <= 0 THEN 'outofstock' ELSE 'instock' END, 'status disagrees with quantity',
       'derived from quantity'
FROM erp_products
WHERE stock_status IS DISTINCT FROM (CASE WHEN stock_quantity <= 0 THEN 'outofstock' ELSE 'instock' END)
"""

CLEAN_WEB_RESULT_SQL = CLEAN_WEB_SQL

WEB_FILTER_AUDIT_SQL = """
SELECT count(*) AS export_rows,
       count(*) FILTER (WHERE post_type = 'attachment') AS attachment_rows,
       count(*) FILTER (WHERE post_type = 'product') AS product_rows,
       count(*) FILTER (WHERE post_type = 'product' AND sku IS NULL) AS products_without_sku,
       count(*) FILTER (WHERE post_type = 'product' AND sku IS NOT NULL) AS usable_products,
       count(*) - count(*) FILTER (WHERE post_type = 'attachment')
                - count(*) FILTER (WHERE post_type = 'product') AS other_rows
FROM web_export
"""

LINK_ERP_CHECKED_SQL = """
SELECT e.product_id, l.id_web FROM erp_products e LEFT JOIN product_links l ON e.product_id = l.product_id
"""

ATTACH_WEB_CHECKED_SQL = f"""
WITH w AS ({CLEAN_WEB_SQL})
SELECT e.product_id, l.id_web, w.sku, w.total_sales, w.product_type
FROM erp_products e LEFT JOIN product_links l ON e.product_id = l.product_id LEFT JOIN w ON l.id_web = w.sku
"""

UNCHECKED_JOIN_FANOUT_SQL = """
SELECT e.product_id, l.id_web, w.sku, w.post_type, w.total_sales
FROM erp_products e LEFT JOIN product_links l ON e.product_id = l.product_id
LEFT JOIN web_export w ON l.id_web = w.sku
"""

JOIN_COVERAGE_SQL = with_catalog("""
SELECT count(*) AS erp_products,
       count(*) FILTER (WHERE id_web IS NULL) AS without_web_id,
       count(*) FILTER (WHERE sku IS NULL) AS without_web_match,
       count(*) FILTER (WHERE sku IS NOT NULL) AS matched,
       round(count(*) FILTER (WHERE sku IS NOT NULL) / NULLIF(count(*), 0), 4) AS coverage_rate
FROM catalog
""")

JOIN_FUNNEL_SQL = with_catalog("""
, c AS (SELECT count(*) AS erp, count(id_web) AS with_web_id, count(sku) AS matched FROM catalog)
SELECT 1 AS step_order, 'erp' AS step, erp AS products, 0 AS lost FROM c
UNION ALL SELECT 2, 'with_web_id', with_web_id, erp - with_web_id FROM c
UNION ALL SELECT 3, 'matched', matched, with_web_id - matched FROM c
""")

UNMATCHED_PRODUCTS_SQL = with_catalog("""
SELECT product_id, id_web, CASE WHEN id_web IS NULL THEN 'no_web_id' ELSE 'web_id_not_found' END AS reason,
       stock_value
FROM catalog WHERE sku IS NULL
""")

UNMATCHED_BY_REASON_SQL = with_catalog("""
SELECT CASE WHEN id_web IS NULL THEN 'no_web_id' ELSE 'web_id_not_found' END AS reason,
       count(*) AS products, sum(stock_value) AS stock_value
FROM catalog WHERE sku IS NULL GROUP BY 1
""")

LISTED_PRODUCTS_SQL = with_catalog("""
SELECT product_id, sku, product_type, price, purchase_price, stock_quantity, total_sales, net_price,
       net_revenue, margin_on_price_pct, months_of_stock, stock_value, price_suspect
FROM catalog WHERE sku IS NOT NULL
""")

LEGACY_KPIS_SQL = with_catalog("""
SELECT product_id, price * total_sales AS gross_revenue,
       (price - purchase_price) / NULLIF(price, 0) * 100 AS gross_price_margin_pct,
       CASE WHEN total_sales = 0 AND stock_quantity > 0 THEN 0.0
            ELSE stock_quantity / NULLIF(total_sales / 12.0, 0) END AS annualised_months_of_stock
FROM catalog
""")

EVALUATION_BASE_SQL = f"""
WITH w AS ({CLEAN_WEB_SQL})
SELECT e.product_id, CASE WHEN e.price < 0 THEN -e.price ELSE e.price END AS price, e.purchase_price,
       CASE WHEN e.stock_quantity < 0 THEN 0 ELSE e.stock_quantity END AS stock_quantity, e.stock_status,
       w.total_sales, w.product_type
FROM erp_products e JOIN product_links l ON e.product_id = l.product_id JOIN w ON l.id_web = w.sku
WHERE e.purchase_price > 0
"""

PARETO_CURVE_SQL = with_catalog("""
, p AS (SELECT product_id, net_revenue AS value FROM catalog WHERE net_revenue > 0),
r AS (SELECT product_id, value,
             row_number() OVER (ORDER BY value DESC, product_id) AS rank,
             sum(value) OVER (ORDER BY value DESC, product_id ROWS UNBOUNDED PRECEDING) AS run,
             sum(value) OVER () AS total, count(*) OVER () AS n FROM p)
SELECT rank, product_id, value, value / total AS share, run / total AS cumulative_share, rank / n AS rank_share
FROM r
""")

HEADLINE_FIGURES_SQL = with_catalog("""
, p AS (SELECT net_revenue AS value,
               sum(net_revenue) OVER (ORDER BY net_revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
                 / sum(net_revenue) OVER () AS cum
        FROM catalog WHERE net_revenue > 0),
k AS (SELECT count(*) AS n, CASE WHEN count(*) > 0 THEN 1 + count(*) FILTER (WHERE cum < 0.8) ELSE 0 END AS k
      FROM p)
SELECT (SELECT sum(price * total_sales) FROM catalog WHERE sku IS NOT NULL) AS gross_revenue,
       (SELECT sum(net_revenue) FROM catalog WHERE sku IS NOT NULL) AS net_revenue,
       (SELECT count(*) FROM catalog WHERE sku IS NOT NULL AND months_of_stock > 12) AS products_over_12_months,
       (SELECT sum(stock_value) FROM catalog WHERE sku IS NOT NULL AND months_of_stock > 12) AS their_stock_value,
       n AS products_with_revenue, k AS products_for_80_pct
FROM k
""")

STOCK_TOTALS_SQL = with_catalog("""
SELECT sum(stock_value) AS total_stock_value, sum(stock_quantity) AS total_units FROM catalog
""")

UNMATCHED_WEB_PRODUCTS_SQL = """
SELECT sku, product_type, total_sales FROM web_export w
WHERE post_type = 'product' AND sku IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM product_links l JOIN erp_products e ON e.product_id = l.product_id WHERE l.id_web = w.sku)
"""
