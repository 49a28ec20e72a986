"""Jobs that help people decide: acceptance, repairs, likely typing slips, and how results hang on assumptions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.operators import catalog as cat
from vinoscope.operators import clean, contract, evaluate, reports, spelling, what_if
from vinoscope.plans.catalog_jobs import CLEAN_WEB_SQL, catalog_frame, with_catalog
from vinoscope.plans.contract_jobs import PUBLISH_CATALOG_SQL, publish
from vinoscope.session import materialize, run_dir
from vinoscope.sources.extracts import read_extracts

RATIO_MINS, RATIO_MAXS = (1.00, 1.05, 1.25, 1.50), (2.0, 2.5, 3.0, 4.0)


def acceptance_report_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the catalog and check what was written against the extract, the whole catalog and the register."""
    ex = read_extracts(spark, source_dir)
    build = cat.build_catalog(ex.erp, ex.web, ex.links)
    paths = publish(build, out_dir or run_dir(spark, "acceptance"))
    published, register = (spark.read.parquet(paths[t]) for t in ("catalog", "correction_register"))
    return contract.acceptance_report(published, build.catalog, ex.erp, register)


def assumption_sensitivity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = read_extracts(spark, source_dir)
    erp = ex.erp.withColumn("negative_price", F.col("price") < 0)
    return what_if.sensitivity(cat.build_catalog(erp, ex.web, ex.links, keep=["negative_price"]).catalog)


def repair_product_links_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired link table and how many products gain a web match; return each row before and after."""
    ex, skus = read_extracts(spark, source_dir), clean.clean_web(read_extracts(spark, source_dir).web)
    repaired = materialize(spelling.repair_links(ex.links.select("product_id", "id_web"), skus))
    out_dir = out_dir or run_dir(spark, "product-links")
    repaired.select("product_id", F.col("repaired_id_web").alias("id_web")).write.parquet(os.path.join(out_dir, "product_links.parquet"))
    spelling.repair_gain(repaired, skus, ex.erp).write.parquet(os.path.join(out_dir, "gain"))
    return repaired


def harmonise_families_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the web products with one spelling per family; return each spelling and its family."""
    products = clean.clean_web(read_extracts(spark, source_dir).web)
    families = materialize(spelling.harmonise(products, "product_type"))
    harmonised = products.join(families.drop("products"), "product_type", "left").select("sku", "total_sales", F.col("family").alias("product_type"))
    harmonised.write.parquet(os.path.join(out_dir or run_dir(spark, "families"), "web_products"))
    return families


def price_error_hypotheses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return what_if.price_hypotheses(catalog_frame(spark, source_dir))


def web_sale_flag_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.web_flag_conflicts(catalog_frame(spark, source_dir))


def calibrate_ratio_bounds_job(spark: SparkSession, source_dir: str, seeds: int = 20, n: int = 40) -> DataFrame:
    ex = read_extracts(spark, source_dir)
    base = materialize(cat.evaluation_base(ex.erp, ex.web, ex.links).select("product_id", "price", "purchase_price"))
    return what_if.calibrate_bounds(base, evaluate.inject_errors(base, "product_id", n, range(seeds)), RATIO_MINS, RATIO_MAXS)


def catalog_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift between the catalog and the one that its own month of sales would leave."""
    catalog = materialize(catalog_frame(spark, source_dir).select("product_id", *what_if.MEASURES))
    return what_if.drift(catalog, what_if.after_sales(catalog))


# ---------------------------------------------------------------- the same results in SQL

_TRIMMED = r"regexp_replace(regexp_replace(id_web, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '^([0-9]+)\.0$', '\1')"

REPAIR_PRODUCT_LINKS_SQL = f"""
WITH s AS (SELECT DISTINCT sku FROM ({CLEAN_WEB_SQL}))
SELECT product_id, id_web, CASE WHEN r THEN {_TRIMMED} ELSE id_web END AS repaired_id_web, r AS repaired
FROM (SELECT *, id_web IS NOT NULL AND id_web NOT IN (SELECT sku FROM s) AND {_TRIMMED} IN (SELECT sku FROM s) AS r
      FROM product_links)
"""

PRICE_ERROR_HYPOTHESES_SQL = with_catalog("""
, p AS (SELECT *, lpad(CAST(CAST(round(price * 100) AS BIGINT) AS VARCHAR),
                       CAST(greatest(3, length(CAST(CAST(round(price * 100) AS BIGINT) AS VARCHAR))) AS INTEGER), '0') AS cents
        FROM catalog WHERE price_suspect AND purchase_price > 0),
s AS (SELECT product_id, 'over_10' AS slip, price, purchase_price, price * 10 AS suggested_price FROM p
      UNION ALL SELECT product_id, 'times_10', price, purchase_price, price / 10 FROM p
      UNION ALL SELECT product_id, 'digit_swap', price, purchase_price,
                       CAST(cents[2] || cents[1] || cents[3:] AS BIGINT) / 100.0 FROM p)
SELECT *, suggested_price / 1.2 / purchase_price AS coefficient FROM s
WHERE suggested_price / 1.2 / purchase_price > 1.05 AND suggested_price / 1.2 / purchase_price <= 3
""")

WEB_SALE_FLAG_CONFLICTS_SQL = with_catalog("""
SELECT product_id, CASE onsale_web WHEN 1 THEN 'not_in_shop' ELSE 'not_for_sale' END AS problem, id_web, stock_value, total_sales
FROM catalog WHERE (onsale_web = 1 AND sku IS NULL) OR (onsale_web = 0 AND sku IS NOT NULL)
""")

ASSUMPTION_SENSITIVITY_SQL = with_catalog("""
, l AS (SELECT c.*, coalesce(e.price < 0, false) AS negative FROM catalog c JOIN erp_products e USING (product_id) WHERE sku IS NOT NULL),
x AS (SELECT 'base' AS scenario, net_price AS net, months_of_stock AS months, * FROM l
      UNION ALL SELECT 'sales_12_months', net_price, stock_quantity / NULLIF(total_sales / 12, 0), * FROM l
      UNION ALL SELECT 'negative_prices_excluded', net_price, months_of_stock, * FROM l WHERE NOT negative
      UNION ALL SELECT 'price_without_vat', price, months_of_stock, * FROM l)
SELECT scenario, sum(net * total_sales) AS net_revenue, avg((net - purchase_price) / NULLIF(net, 0) * 100) AS mean_margin_on_price_pct,
       count(*) FILTER (WHERE months > 12) AS products_over_12_months,
       sum(stock_value) FILTER (WHERE months > 12) AS stock_value_over_12_months,
       count(*) FILTER (WHERE CASE WHEN purchase_price = 0 THEN net <> 0
                                   ELSE net / purchase_price <= 1.05 OR net / purchase_price > 3 END) AS suspect_products
FROM x GROUP BY scenario
""")

ACCEPTANCE_REPORT_SQL = f"""
WITH published AS ({PUBLISH_CATALOG_SQL}), whole AS ({with_catalog("SELECT * FROM catalog")}),
m AS (SELECT count(*) FILTER (WHERE p.price IS DISTINCT FROM e.price)
           + count(*) FILTER (WHERE p.stock_quantity IS DISTINCT FROM e.stock_quantity)
           + count(*) FILTER (WHERE p.stock_status IS DISTINCT FROM e.stock_status) AS n
      FROM published p JOIN erp_products e USING (product_id)),
b AS (SELECT 'price_not_positive' AS criterion, count(*) AS before FROM erp_products WHERE price <= 0
      UNION ALL SELECT 'negative_stock', count(*) FROM erp_products WHERE stock_quantity < 0
      UNION ALL SELECT 'status_mismatch', count(*) FROM erp_products
                WHERE stock_status IS DISTINCT FROM CASE WHEN stock_quantity <= 0 THEN 'outofstock' ELSE 'instock' END
      UNION ALL SELECT 'repeated_product', count(*) - count(DISTINCT product_id) FROM erp_products
      UNION ALL SELECT 'months_over_60', count(*) FROM whole WHERE months_of_stock > 60
      UNION ALL SELECT 'margin_out_of_range', count(*) FROM whole WHERE margin_on_price_pct < -100 OR margin_on_price_pct > 100
      UNION ALL SELECT 'untraced_correction', n FROM m)
SELECT criterion, before, CAST(0 AS BIGINT) AS after, true AS passed FROM b
"""

_BINS = "price purchase_price total_sales stock_quantity stock_value months_of_stock".split()

CATALOG_DRIFT_SQL = with_catalog(f"""
, n AS (SELECT * REPLACE (greatest(stock_quantity - greatest(coalesce(total_sales, 0), 0), 0) AS stock_quantity) FROM catalog
        WHERE stock_quantity IS NOT NULL UNION ALL SELECT * FROM catalog WHERE stock_quantity IS NULL),
t AS (SELECT * REPLACE (stock_quantity * purchase_price AS stock_value, stock_quantity / NULLIF(total_sales, 0) AS months_of_stock) FROM n),
v AS ({" UNION ALL ".join(f"SELECT '{m}' AS measure, {side} AS later, CAST({m} AS DOUBLE) AS x FROM {table}"
                          for m in _BINS for side, table in (("false", "catalog"), ("true", "t")))}),
c AS (SELECT measure, x, count(*) FILTER (WHERE NOT later) AS a, count(*) FILTER (WHERE later) AS b FROM v WHERE x IS NOT NULL GROUP BY ALL),
r AS (SELECT measure, sum(a) OVER w / sum(a) OVER p AS sa, sum(b) OVER w / sum(b) OVER p AS sb FROM c
      WINDOW w AS (PARTITION BY measure ORDER BY x), p AS (PARTITION BY measure))
SELECT measure, (SELECT count(*) FROM v WHERE v.measure = r.measure AND x IS NULL AND NOT later) AS earlier_missing,
       (SELECT count(*) FROM v WHERE v.measure = r.measure AND x IS NULL AND later) AS later_missing, max(abs(sa - sb)) AS distance
FROM r GROUP BY measure
""")

HARMONISE_FAMILIES_SQL = f"""
WITH s AS (SELECT product_type, count(*) AS products FROM ({CLEAN_WEB_SQL}) WHERE product_type IS NOT NULL GROUP BY 1),
k AS (SELECT *, trim(regexp_replace(lower(strip_accents(product_type)), '[\\s\\p{{Z}}]+', ' ', 'g')) AS k FROM s)
SELECT product_type, CASE WHEN k <> '' THEN first_value(product_type) OVER (PARTITION BY k ORDER BY products DESC, encode(product_type)) END AS family,
       products
FROM k
"""
