"""Distribution and correlation jobs on listed catalog products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.operators import reports, stats
from vinoscope.operators.joins import listed
from vinoscope.plans.catalog_jobs import catalog_frame, with_catalog

MEASURES = ["net_price", "purchase_price", "stock_quantity", "total_sales", "margin_on_price_pct",
            "net_revenue", "stock_value"]
LEGACY_MEASURES = ["stock_quantity", "total_sales", "price"]


def _listed(spark: SparkSession, source_dir: str) -> DataFrame:
    return listed(catalog_frame(spark, source_dir))


def price_shape_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lst = _listed(spark, source_dir).filter(F.col("net_price") > 0)
    return stats.shape_stats(lst, {"net_price": F.col("net_price"), "log_net_price": F.log(F.col("net_price"))})


def price_normality_test_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normality of net price and its logarithm within each product family."""
    lst = _listed(spark, source_dir).filter(F.col("net_price") > 0)
    return stats.normality_test(lst, {"net_price": F.col("net_price"), "log_net_price": F.log(F.col("net_price"))},
                                key="product_id", by=["product_type"], n=500, seed=42)


def price_qq_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lst = _listed(spark, source_dir).filter(F.col("net_price") > 0)
    return stats.qq_points(lst, F.log(F.col("net_price")), "product_id")


def price_qq_line_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.qq_line(price_qq_points_job(spark, source_dir))


def price_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.histogram(_listed(spark, source_dir), F.col("net_price"), bins=45)


def log_price_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lst = _listed(spark, source_dir).filter(F.col("net_price") > 0)
    return stats.histogram(lst, F.log(F.col("net_price")), bins=45)


def coverage_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lst = _listed(spark, source_dir)
    methods = reports.coverage_methods(lst)
    lf = stats.long_form(lst, methods, name="method", value="coverage")
    return stats.histogram(lf, F.col("coverage"), bins=45, value_range=(0.0, 60.0), clip=60.0,
                           by="method", groups=list(methods))


def price_box_by_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lst = _listed(spark, source_dir).filter(F.col("price").isNotNull())
    return stats.box_stats(lst, "price", ["stock_status"])


def pearson_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.pearson_matrix(_listed(spark, source_dir), MEASURES, "complete")


def legacy_pearson_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.pearson_matrix(_listed(spark, source_dir), LEGACY_MEASURES, "pairwise", count_name="pair_rows")


def spearman_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.spearman_matrix(_listed(spark, source_dir), MEASURES)


def correlation_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lst = _listed(spark, source_dir)
    return stats.correlation_gaps(stats.pearson_matrix(lst, MEASURES), stats.spearman_matrix(lst, MEASURES), MEASURES)


# ---------------------------------------------------------------- the same results in SQL

PRICE_SHAPE_STATS_SQL = with_catalog("""
, v AS (SELECT 'net_price' AS variable, net_price AS x FROM catalog WHERE sku IS NOT NULL AND net_price > 0
        UNION ALL
        SELECT 'log_net_price', ln(net_price) FROM catalog WHERE sku IS NOT NULL AND net_price > 0),
m AS (SELECT variable, x, avg(x) OVER (PARTITION BY variable) AS mu FROM v),
c AS (SELECT variable, count(*) AS rows, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
             avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3, avg(pow(x - mu, 4)) AS m4
      FROM m GROUP BY variable)
SELECT variable, rows, mean, median,
       CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS excess_kurtosis
FROM c
""")

PRICE_HISTOGRAM_SQL = with_catalog("""
, v AS (SELECT net_price AS x FROM catalog WHERE sku IS NOT NULL AND net_price IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT lo, (hi - lo) / 45.0 AS w FROM s),
c AS (SELECT CAST(least(floor((x - lo) / w) + 1, 45) AS INTEGER) AS bin, count(*) AS cnt FROM v, b GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo, w FROM b, range(1, 46) t(i))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(cnt, 0) AS count
FROM g LEFT JOIN c ON g.bin = c.bin
""")

LOG_PRICE_HISTOGRAM_SQL = with_catalog("""
, v AS (SELECT ln(net_price) AS x FROM catalog WHERE sku IS NOT NULL AND net_price > 0),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT lo, (hi - lo) / 45.0 AS w FROM s),
c AS (SELECT CAST(least(floor((x - lo) / w) + 1, 45) AS INTEGER) AS bin, count(*) AS cnt FROM v, b GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo, w FROM b, range(1, 46) t(i))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(cnt, 0) AS count
FROM g LEFT JOIN c ON g.bin = c.bin
""")

COVERAGE_HISTOGRAM_SQL = with_catalog("""
, l AS (SELECT 'annualised' AS method, stock_quantity / NULLIF(total_sales / 12.0, 0) AS x FROM catalog
        WHERE sku IS NOT NULL
        UNION ALL SELECT 'monthly', months_of_stock FROM catalog WHERE sku IS NOT NULL),
v AS (SELECT method, CASE WHEN x > 60 THEN 60.0 ELSE x END AS x FROM l WHERE x IS NOT NULL),
f AS (SELECT * FROM v WHERE x >= 0 AND x <= 60),
c AS (SELECT method, CAST(least(floor(x / (60.0 / 45.0)) + 1, 45) AS INTEGER) AS bin, count(*) AS cnt
      FROM f GROUP BY ALL),
g AS (SELECT DISTINCT method, CAST(i AS INTEGER) AS bin FROM f, range(1, 46) t(i))
SELECT g.method, g.bin, (g.bin - 1) * (60.0 / 45.0) AS lower, g.bin * (60.0 / 45.0) AS upper,
       coalesce(cnt, 0) AS count
FROM g LEFT JOIN c ON g.method = c.method AND g.bin = c.bin
""")

PRICE_BOX_BY_STATUS_SQL = with_catalog("""
, v AS (SELECT stock_status, price FROM catalog WHERE sku IS NOT NULL AND price IS NOT NULL),
q AS (SELECT stock_status, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3, count(*) AS rows FROM v GROUP BY 1),
w AS (SELECT q.stock_status, rows, q1, median, q3,
             min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM v JOIN q USING (stock_status) GROUP BY ALL)
SELECT w.stock_status, rows, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM v WHERE v.stock_status = w.stock_status
          AND (price < lower_whisker OR price > upper_whisker)) AS outliers
FROM w
""")


def _pearson_sql(cols: list[str], complete: bool, count_name: str) -> str:
    where = " AND ".join(f"{c} IS NOT NULL" for c in cols) if complete else "true"
    parts = []
    for a in cols:
        for b in cols:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            if a == b:
                r = f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
                     f"AND stddev_samp(CASE WHEN {both} THEN {a} END) > 0 "
                     f"AND stddev_samp(CASE WHEN {both} THEN {b} END) > 0 "
                     f"THEN covar_samp({a}, {b}) / (stddev_samp(CASE WHEN {both} THEN {a} END) "
                     f"* stddev_samp(CASE WHEN {both} THEN {b} END)) END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS pearson, "
                         f"count(*) FILTER (WHERE {both}) AS {count_name} FROM d")
    src = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return with_catalog(f", d AS (SELECT {src} FROM catalog WHERE sku IS NOT NULL AND {where}) "
                        + " UNION ALL ".join(parts))


PEARSON_MATRIX_SQL = _pearson_sql(MEASURES, True, "complete_rows")
LEGACY_PEARSON_MATRIX_SQL = _pearson_sql(LEGACY_MEASURES, False, "pair_rows")


def _spearman_sql(cols: list[str]) -> str:
    where = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    ranks = ", ".join(f"CAST(rank() OVER (ORDER BY {c}) AS DOUBLE) - 1 + "
                      f"(count(*) OVER (PARTITION BY {c}) + 1) / 2.0 AS {c}" for c in cols)
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                r = f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
                     f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS spearman FROM rk")
    return with_catalog(f", d AS (SELECT * FROM catalog WHERE sku IS NOT NULL AND {where}), "
                        f"rk AS (SELECT {ranks} FROM d) " + " UNION ALL ".join(parts))


SPEARMAN_MATRIX_SQL = _spearman_sql(MEASURES)
