"""Report jobs over the catalog: revenue, concentration, rankings, coverage and margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.functions import kpi
from vinoscope.operators import concentration as conc
from vinoscope.operators import reports
from vinoscope.operators.joins import listed
from vinoscope.operators.ranking import top_k
from vinoscope.plans.catalog_jobs import catalog_frame, with_catalog


def _listed(spark: SparkSession, source_dir: str) -> DataFrame:
    return listed(catalog_frame(spark, source_dir))


def revenue_bridge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_bridge(_listed(spark, source_dir))


def pareto_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conc.pareto_curve(catalog_frame(spark, source_dir))


def revenue_concentration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conc.concentration(conc.pareto_curve(catalog_frame(spark, source_dir)))


def top_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conc.top_share(catalog_frame(spark, source_dir), "net_revenue", "product_id", 20)


def pareto_within_top_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lst = _listed(spark, source_dir).withColumn("gross_revenue", kpi.gross_revenue("price", "total_sales"))
    rev = conc.pareto_within_top(lst, "gross_revenue").select(F.lit("gross_revenue").alias("measure"), "*")
    units = conc.pareto_within_top(lst, "total_sales").select(F.lit("units").alias("measure"), "*")
    return rev.unionByName(units)


def lorenz_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conc.lorenz_table(conc.pareto_curve(catalog_frame(spark, source_dir)))


def _top(spark, source_dir, by, k, cols, lst=None):
    lst = lst if lst is not None else _listed(spark, source_dir)
    return top_k(lst, by, k, "product_id").select(F.col("position").cast("int"), *cols)


def top_products_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _top(spark, source_dir, "net_revenue", 20, ["product_id", "product_type", "total_sales", "net_revenue"])


def top_products_by_units_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _top(spark, source_dir, "total_sales", 20, ["product_id", "product_type", "total_sales", "net_revenue"])


def top_products_by_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _top(spark, source_dir, "months_of_stock", 20,
                ["product_id", "stock_quantity", "total_sales", "months_of_stock"])


def top_suspects_by_stock_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    suspects = _listed(spark, source_dir).filter(F.col("price_suspect"))
    return _top(spark, source_dir, "stock_value", 3, ["product_id", "price", "purchase_price", "stock_value"],
                suspects)


def slow_movers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.slow_movers(_listed(spark, source_dir))


def coverage_comparison_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.coverage_comparison(_listed(spark, source_dir))


def dormant_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dormant_stock(_listed(spark, source_dir))


def margin_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.margin_summary(catalog_frame(spark, source_dir))


def margin_by_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.margin_by_family(_listed(spark, source_dir), min_count=2)


def legacy_margin_by_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.margin_by_family(_listed(spark, source_dir), min_count=1, corrected=False)


def weighted_margin_by_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weighted_margin(_listed(spark, source_dir))


def price_review_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_review(_listed(spark, source_dir))


def price_review_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_review_counts(_listed(spark, source_dir))


# ---------------------------------------------------------------- the same results in SQL

REVENUE_BRIDGE_SQL = with_catalog("""
SELECT sum(price * total_sales) AS gross_revenue, sum(price * total_sales) - sum(net_revenue) AS vat,
       sum(net_revenue) AS net_revenue
FROM catalog WHERE sku IS NOT NULL
""")

_CURVE = """
, p AS (SELECT product_id, net_revenue AS value FROM catalog WHERE net_revenue > 0),
r AS (SELECT product_id, value,
             row_number() OVER (ORDER BY value DESC, product_id) AS rank,
             sum(value) OVER (ORDER BY value DESC, product_id ROWS UNBOUNDED PRECEDING) / sum(value) OVER ()
               AS cumulative_share,
             count(*) OVER () AS n FROM p)
"""

REVENUE_CONCENTRATION_SQL = with_catalog(_CURVE + """
, a AS (SELECT count(*) AS n, count(*) FILTER (WHERE cumulative_share < 0.8) AS below FROM r)
SELECT CASE WHEN n > 0 THEN below + 1 ELSE 0 END AS k, n,
       round(CASE WHEN n > 0 THEN (below + 1) / n END, 4) AS share,
       CASE WHEN n = 0 THEN NULL WHEN (below + 1) / n <= 0.3 THEN 'concentration' ELSE 'dispersion' END AS label
FROM a
""")

LORENZ_TABLE_SQL = with_catalog(_CURVE + """
SELECT rank, rank / n AS x, cumulative_share AS observed, rank / n AS equality,
       1 - pow(1 - rank / n, ln(0.2) / ln(0.8)) AS reference_80_20
FROM r
""")

TOP_REVENUE_SHARE_SQL = with_catalog("""
, v AS (SELECT product_id, net_revenue FROM catalog WHERE net_revenue IS NOT NULL),
t AS (SELECT sum(net_revenue) AS top_revenue FROM
        (SELECT net_revenue FROM v ORDER BY net_revenue DESC, product_id LIMIT 20))
SELECT top_revenue, (SELECT sum(net_revenue) FROM v) AS total_revenue,
       top_revenue / NULLIF((SELECT sum(net_revenue) FROM v), 0) AS share
FROM t
""")

PARETO_WITHIN_TOP_SQL = with_catalog("""
, g AS (SELECT product_id, price * total_sales AS v FROM catalog WHERE sku IS NOT NULL),
u AS (SELECT product_id, total_sales AS v FROM catalog WHERE sku IS NOT NULL),
m AS (SELECT 'gross_revenue' AS measure, * FROM (SELECT * FROM g WHERE v IS NOT NULL ORDER BY v DESC, product_id LIMIT 20)
      UNION ALL
      SELECT 'units', * FROM (SELECT * FROM u WHERE v IS NOT NULL ORDER BY v DESC, product_id LIMIT 20)),
c AS (SELECT measure, v,
             sum(v) OVER (PARTITION BY measure ORDER BY v DESC, product_id ROWS UNBOUNDED PRECEDING) AS run,
             sum(v) OVER (PARTITION BY measure) AS tot FROM m)
SELECT measure, max(tot) AS top_total, count(*) FILTER (WHERE run / tot <= 0.8) AS products_to_80,
       count(*) FILTER (WHERE run / tot <= 0.8) / count(*) AS share_of_top
FROM c GROUP BY measure
""")


def _top_sql(by: str, k: int, cols: str, where: str = "sku IS NOT NULL") -> str:
    return with_catalog(f"""
SELECT CAST(row_number() OVER (ORDER BY {by} DESC NULLS LAST, product_id) AS INTEGER) AS position, {cols}
FROM catalog WHERE {where} ORDER BY {by} DESC NULLS LAST, product_id LIMIT {k}
""")


TOP_PRODUCTS_BY_REVENUE_SQL = _top_sql("net_revenue", 20, "product_id, product_type, total_sales, net_revenue")
TOP_PRODUCTS_BY_UNITS_SQL = _top_sql("total_sales", 20, "product_id, product_type, total_sales, net_revenue")
TOP_PRODUCTS_BY_COVERAGE_SQL = _top_sql("months_of_stock", 20, "product_id, stock_quantity, total_sales, months_of_stock")
TOP_SUSPECTS_BY_STOCK_VALUE_SQL = _top_sql("stock_value", 3, "product_id, price, purchase_price, stock_value",
                                            "sku IS NOT NULL AND price_suspect")

SLOW_MOVERS_SQL = with_catalog("""
SELECT CAST(row_number() OVER (ORDER BY stock_value DESC NULLS LAST, product_id) AS INTEGER) AS position,
       product_id, months_of_stock, stock_value,
       CASE WHEN months_of_stock > 24 THEN 'critical' ELSE 'warning' END AS level
FROM catalog WHERE sku IS NOT NULL AND months_of_stock > 12
ORDER BY stock_value DESC NULLS LAST, product_id LIMIT 15
""")

COVERAGE_COMPARISON_SQL = with_catalog("""
, l AS (SELECT 'annualised' AS method, stock_quantity / NULLIF(total_sales / 12.0, 0) AS coverage, stock_value
        FROM catalog WHERE sku IS NOT NULL
        UNION ALL
        SELECT 'monthly', months_of_stock, stock_value FROM catalog WHERE sku IS NOT NULL)
SELECT method, count(*) FILTER (WHERE coverage > 12) AS products_over,
       sum(stock_value) FILTER (WHERE coverage > 12) AS stock_value_over,
       round(quantile_cont(coverage, 0.5), 1) AS median_months, round(max(coverage), 1) AS max_months
FROM l GROUP BY method
""")

DORMANT_STOCK_SQL = with_catalog("""
SELECT count(*) AS products, sum(stock_value) AS stock_value
FROM catalog WHERE sku IS NOT NULL AND months_of_stock IS NULL AND stock_quantity > 0
""")

MARGIN_SUMMARY_SQL = with_catalog("""
, g AS (SELECT *, (price - purchase_price) / NULLIF(price, 0) * 100 AS gm FROM catalog)
SELECT avg(gm) FILTER (WHERE sku IS NOT NULL) AS mean_gross_price_margin_pct,
       avg(margin_on_price_pct) FILTER (WHERE sku IS NOT NULL) AS mean_margin_on_price_pct,
       avg(margin_on_cost_pct) FILTER (WHERE sku IS NOT NULL) AS mean_margin_on_cost_pct,
       min(gm) AS min_gross_price_margin_pct, max(gm) AS max_gross_price_margin_pct
FROM g
""")

MARGIN_BY_FAMILY_SQL = with_catalog("""
SELECT product_type, count(*) AS products,
       avg((price - purchase_price) / NULLIF(price, 0) * 100) AS mean_gross_price_margin_pct,
       avg(margin_on_price_pct) AS mean_margin_on_price_pct
FROM catalog WHERE sku IS NOT NULL AND product_type IS NOT NULL
GROUP BY product_type HAVING count(*) >= 2
""")

LEGACY_MARGIN_BY_FAMILY_SQL = with_catalog("""
SELECT product_type, count(*) AS products,
       avg((price - purchase_price) / NULLIF(price, 0) * 100) AS mean_gross_price_margin_pct
FROM catalog WHERE sku IS NOT NULL AND product_type IS NOT NULL
GROUP BY product_type
""")

WEIGHTED_MARGIN_BY_FAMILY_SQL = with_catalog("""
SELECT product_type, round(sum(net_revenue), 1) AS net_revenue,
       round(CASE WHEN sum(net_revenue) > 0 AND count(margin_on_price_pct) = count(*)
                  THEN sum(margin_on_price_pct * net_revenue) / sum(net_revenue) END, 1) AS weighted_margin_pct,
       round(avg(margin_on_price_pct), 1) AS simple_margin_pct
FROM catalog WHERE sku IS NOT NULL AND net_revenue IS NOT NULL AND product_type IS NOT NULL
GROUP BY product_type
""")

PRICE_REVIEW_SQL = with_catalog("""
SELECT product_id, price, net_price, purchase_price, round(net_price / NULLIF(purchase_price, 0), 2) AS coefficient
FROM catalog WHERE sku IS NOT NULL AND price_suspect
""")

PRICE_REVIEW_COUNTS_SQL = with_catalog("""
SELECT count(*) FILTER (WHERE price_suspect) AS suspect, count(*) FILTER (WHERE NOT price_suspect) AS conforming
FROM catalog WHERE sku IS NOT NULL
""")
