"""Profiling jobs on the raw extracts, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.operators import clean, profile, stats
from vinoscope.sources.extracts import read_extracts


def profile_web_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile(read_extracts(spark, source_dir).web)


def describe_erp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.describe(read_extracts(spark, source_dir).erp, ["price", "purchase_price", "stock_quantity"])


def value_counts_stock_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.value_counts(read_extracts(spark, source_dir).erp, "stock_status", "products")


def value_counts_post_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.value_counts(read_extracts(spark, source_dir).web, "post_type", "export_rows")


def duplicate_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = read_extracts(spark, source_dir)
    return profile.duplicate_counts([
        ("erp_products", ex.erp, "product_id"), ("product_links", ex.links, "product_id"),
        ("product_links", ex.links, "id_web"), ("web_export", ex.web, "sku"),
        ("web_products", clean.clean_web(ex.web), "sku")])


def null_patterns_web_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.null_patterns(read_extracts(spark, source_dir).web,
                                 ["sku", "total_sales", "product_type", "post_type", "tax_status"])


def inspect_erp_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = read_extracts(spark, source_dir).erp
    flagged = erp.select(
        "product_id", "price", "stock_quantity", "stock_status",
        F.coalesce(F.col("price") < 0, F.lit(False)).alias("negative_price"),
        F.coalesce(F.col("stock_quantity") < 0, F.lit(False)).alias("negative_stock"),
        (F.col("price").isNull() | F.col("stock_quantity").isNull() | F.col("stock_status").isNull()
         | F.col("purchase_price").isNull()).alias("missing_value"))
    return profile.inspect(flagged, F.col("negative_price") | F.col("negative_stock") | F.col("missing_value"))


# ---------------------------------------------------------------- the same results in SQL

PROFILE_WEB_COLUMNS_SQL = """
SELECT * FROM (
  SELECT 1 AS column_position, 'sku' AS column_name, 'string' AS data_type, count(*) AS rows,
         count(sku) AS non_null, count(*) - count(sku) AS nulls FROM web_export
  UNION ALL SELECT 2, 'total_sales', 'double', count(*), count(total_sales), count(*) - count(total_sales)
  FROM web_export
  UNION ALL SELECT 3, 'product_type', 'string', count(*), count(product_type), count(*) - count(product_type)
  FROM web_export
  UNION ALL SELECT 4, 'post_type', 'string', count(*), count(post_type), count(*) - count(post_type) FROM web_export
  UNION ALL SELECT 5, 'tax_status', 'string', count(*), count(tax_status), count(*) - count(tax_status)
  FROM web_export)
"""

DESCRIBE_ERP_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM erp_products"""
    for c in ["price", "purchase_price", "stock_quantity"])

VALUE_COUNTS_STOCK_STATUS_SQL = """
SELECT stock_status, count(*) AS products FROM erp_products WHERE stock_status IS NOT NULL GROUP BY 1
"""

VALUE_COUNTS_POST_TYPE_SQL = """
SELECT post_type, count(*) AS export_rows FROM web_export WHERE post_type IS NOT NULL GROUP BY 1
"""


def _dup_sql(table: str, key: str, src: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS key_column, "
            f"count(*) - count(DISTINCT {key}) - CASE WHEN count(*) FILTER (WHERE {key} IS NULL) > 0 THEN 1 ELSE 0 END "
            f"AS extra_rows FROM {src}")


DUPLICATE_COUNTS_SQL = " UNION ALL ".join([
    _dup_sql("erp_products", "product_id", "erp_products"),
    _dup_sql("product_links", "product_id", "product_links"),
    _dup_sql("product_links", "id_web", "product_links"),
    _dup_sql("web_export", "sku", "web_export"),
    _dup_sql("web_products", "sku", "(SELECT sku FROM web_export WHERE post_type = 'product' AND sku IS NOT NULL)"),
])

NULL_PATTERNS_WEB_SQL = """
SELECT sku IS NULL AS sku_missing, total_sales IS NULL AS total_sales_missing,
       product_type IS NULL AS product_type_missing, post_type IS NULL AS post_type_missing,
       tax_status IS NULL AS tax_status_missing, count(*) AS rows
FROM web_export GROUP BY ALL
"""

INSPECT_ERP_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT product_id, price, stock_quantity, stock_status, coalesce(price < 0, false) AS negative_price,
         coalesce(stock_quantity < 0, false) AS negative_stock,
         (price IS NULL OR stock_quantity IS NULL OR stock_status IS NULL OR purchase_price IS NULL) AS missing_value
  FROM erp_products) t
WHERE negative_price OR negative_stock OR missing_value
"""
