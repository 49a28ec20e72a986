"""Cleaning of the raw extracts, with an audit trail.

Each rule is a single projection, so the whole cleaning of the ERP is one scan
fused into one whole-stage-codegen span; the register of corrections is built
from the same scan with ``inline`` of a conditional array of structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IN_STOCK = "instock"
OUT_OF_STOCK = "outofstock"


def derived_status(quantity: Column | str) -> Column:
    """``outofstock`` when the quantity is <= 0, else ``instock`` (NULL quantity included)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.when(q <= 0, F.lit(OUT_OF_STOCK)).otherwise(F.lit(IN_STOCK))


def fix_price_sign(erp: DataFrame, price: str = "price") -> DataFrame:
    """A negative price becomes its absolute value; zero and NULL stay."""
    return erp.withColumn(price, F.when(F.col(price) < 0, -F.col(price)).otherwise(F.col(price)))


def clamp_stock(erp: DataFrame, stock: str = "stock_quantity") -> DataFrame:
    """Negative stock becomes 0; NULL stays (``greatest`` would turn NULL into 0)."""
    return erp.withColumn(stock, F.when(F.col(stock) < 0, F.lit(0).cast("bigint")).otherwise(F.col(stock)))


def derive_stock_status(erp: DataFrame, stock: str = "stock_quantity", status: str = "stock_status") -> DataFrame:
    """Replace the typed status by the one derived from the quantity."""
    return erp.withColumn(status, derived_status(stock))


def status_mismatches(erp: DataFrame, stock: str = "stock_quantity", status: str = "stock_status") -> DataFrame:
    """Rows whose stored status differs exactly from the derived one; NULL always differs."""
    return (erp.withColumn("derived_status", derived_status(stock))
               .filter(~F.col(status).eqNullSafe(F.col("derived_status"))))


def clean_erp(erp: DataFrame) -> DataFrame:
    """Price sign, stock clamp and status derivation, in that order."""
    return erp.transform(fix_price_sign).transform(clamp_stock).transform(derive_stock_status)


def correction_register(erp: DataFrame, run_at: Column | None = None) -> DataFrame:
    """One row per correction the cleaning applies: price, then stock, then status.

    ``before`` and ``after`` are text; ``after`` for the status is the derived
    value itself. The status comparison uses the corrected quantity, which
    derives the same status as the raw one.
    """
    price, stock, status = F.col("price"), F.col("stock_quantity"), F.col("stock_status")
    fixed_stock = F.when(stock < 0, F.lit(0).cast("bigint")).otherwise(stock)
    new_status = derived_status(fixed_stock)

    def entry(order: int, field: str, anomaly: str, before: Column, after: Column, treatment: str) -> Column:
        return F.struct(
            F.lit(order).alias("field_order"), F.lit(field).alias("field"),
            before.cast("string").alias("before"), after.cast("string").alias("after"),
            F.lit(anomaly).alias("anomaly"), F.lit(treatment).alias("treatment"))

    corrections = F.array_compact(F.array(
        F.when(price < 0, entry(1, "price", "negative price", price, -price,
                                "absolute value (sign error)")),
        F.when(stock < 0, entry(2, "stock_quantity", "negative stock", stock, F.lit(0),
                                "set to 0 (physical stock cannot be negative)")),
        F.when(~status.eqNullSafe(new_status),
               entry(3, "stock_status", "status disagrees with quantity", status, new_status,
                     "derived from quantity")),
    ))
    out = erp.select("product_id", F.inline(corrections))
    if run_at is not None:
        out = out.withColumn("run_at", run_at)
    return out.select("product_id", "field_order", "field", "before", "after", "anomaly", "treatment",
                      *(["run_at"] if run_at is not None else []))


def clean_web(web: DataFrame) -> DataFrame:
    """Product posts with a SKU, projected to SKU, units sold and family; no de-duplication.

    Both predicates reach the Parquet scan as pushed filters, which also removes
    the attachment rows that concentrate on a few SKUs.
    """
    return (web.filter((F.col("post_type") == "product") & F.col("sku").isNotNull())
               .select(F.col("sku").cast("string").alias("sku"), "total_sales", "product_type"))


def web_filter_audit(web: DataFrame) -> DataFrame:
    """Counts explaining how the export shrinks to usable products, in one aggregate."""
    post, sku = F.col("post_type"), F.col("sku")
    return web.agg(
        F.count(F.lit(1)).alias("export_rows"),
        F.count_if(post == "attachment").alias("attachment_rows"),
        F.count_if(post == "product").alias("product_rows"),
        F.count_if((post == "product") & sku.isNull()).alias("products_without_sku"),
        F.count_if((post == "product") & sku.isNotNull()).alias("usable_products"),
    ).withColumn("other_rows", F.col("export_rows") - F.col("attachment_rows") - F.col("product_rows"))
