"""Business reports on the catalog: revenue, stock coverage, margins and price review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinoscope.functions import kpi
from vinoscope.operators.ranking import exact_quantiles, top_k
from vinoscope.operators.stats import long_form


def revenue_bridge(listed: DataFrame) -> DataFrame:
    """Gross revenue, the VAT in it and net revenue over listed products."""
    agg = listed.agg(F.sum(kpi.gross_revenue("price", "total_sales")).alias("gross_revenue"),
                     F.sum("net_revenue").alias("net_revenue"))
    return agg.select("gross_revenue", (F.col("gross_revenue") - F.col("net_revenue")).alias("vat"), "net_revenue")


def stock_totals(catalog: DataFrame) -> DataFrame:
    """Total stock value at cost and total units over all products, matched or not."""
    return catalog.agg(F.sum("stock_value").alias("total_stock_value"), F.sum("stock_quantity").alias("total_units"))


def coverage_methods(listed: DataFrame) -> dict[str, object]:
    """The two coverage formulas compared: annualised (infinite is missing) and monthly."""
    return {"annualised": kpi.annualised_months_of_stock("stock_quantity", "total_sales", "null"),
            "monthly": F.col("months_of_stock")}


def coverage_comparison(listed: DataFrame, over: float = 12.0,
                        partitions: int | None = None) -> DataFrame:
    """Per method: products above ``over`` months, their stock value, median and max coverage; both rows also without products."""
    lf = long_form(listed, coverage_methods(listed), name="method", value="coverage", keep=["stock_value"])
    agg = lf.groupBy("method").agg(
        F.count_if(F.col("coverage") > over).alias("products_over"),
        F.sum(F.when(F.col("coverage") > over, F.col("stock_value"))).alias("stock_value_over"),
        F.round(F.max("coverage"), 1).alias("max_months"))
    med = exact_quantiles(lf, "coverage", {"median_months": 0.5}, by=["method"], partitions=partitions)
    methods = listed.sparkSession.createDataFrame([(m,) for m in coverage_methods(listed)], "method string")
    return (methods.join(agg, "method", "left").join(med.drop("n"), "method", "left")
               .select("method", F.coalesce("products_over", F.lit(0)).alias("products_over"), "stock_value_over", F.round("median_months", 1).alias("median_months"),
                       "max_months"))


def dormant_stock(listed: DataFrame) -> DataFrame:
    """Listed products with stock but no coverage (no sales): count and stock value."""
    d = listed.filter(F.col("months_of_stock").isNull() & (F.col("stock_quantity") > 0))
    return d.agg(F.count(F.lit(1)).alias("products"), F.sum("stock_value").alias("stock_value"))


def slow_movers(listed: DataFrame, over: float = 12.0, critical: float = 24.0, k: int = 15) -> DataFrame:
    """Top ``k`` by stock value among coverage above ``over``; critical above ``critical``."""
    slow = listed.filter(F.col("months_of_stock") > over)
    top = top_k(slow, "stock_value", k, "product_id")
    return top.select(F.col("position").cast("int"), "product_id", "months_of_stock", "stock_value",
                      F.when(F.col("months_of_stock") > critical, F.lit("critical")).otherwise(F.lit("warning"))
                       .alias("level"))


def gross_margin(df: DataFrame) -> DataFrame:
    return df.withColumn("gross_price_margin_pct", kpi.gross_price_margin_pct("price", "purchase_price"))


def margin_summary(catalog: DataFrame) -> DataFrame:
    """Means of the three margins over listed rows; range of the gross margin over all rows."""
    c = gross_margin(catalog)
    is_listed = F.col("sku").isNotNull()
    return c.agg(
        F.avg(F.when(is_listed, F.col("gross_price_margin_pct"))).alias("mean_gross_price_margin_pct"),
        F.avg(F.when(is_listed, F.col("margin_on_price_pct"))).alias("mean_margin_on_price_pct"),
        F.avg(F.when(is_listed, F.col("margin_on_cost_pct"))).alias("mean_margin_on_cost_pct"),
        F.min("gross_price_margin_pct").alias("min_gross_price_margin_pct"),
        F.max("gross_price_margin_pct").alias("max_gross_price_margin_pct"))


def margin_by_family(listed: DataFrame, min_count: int = 2, corrected: bool = True) -> DataFrame:
    """Unweighted mean margins per non-NULL family with at least ``min_count`` products."""
    g = gross_margin(listed).filter(F.col("product_type").isNotNull()).groupBy("product_type")
    aggs = [F.count(F.lit(1)).alias("products"), F.avg("gross_price_margin_pct").alias("mean_gross_price_margin_pct")]
    if corrected:
        aggs.append(F.avg("margin_on_price_pct").alias("mean_margin_on_price_pct"))
    out = g.agg(*aggs)
    if min_count > 1:
        out = out.filter(F.col("products") >= min_count)
    return out


def weighted_margin(listed: DataFrame) -> DataFrame:
    """Per family: net revenue, revenue-weighted margin on price and the simple mean, 1 decimal."""
    rows = listed.filter(F.col("net_revenue").isNotNull() & F.col("product_type").isNotNull())
    m, r = F.col("margin_on_price_pct"), F.col("net_revenue")
    agg = rows.groupBy("product_type").agg(
        F.sum(r).alias("net_revenue"), F.sum(m * r).alias("__mr"), F.count(F.lit(1)).alias("__n"),
        F.count(m).alias("__nm"), F.avg(m).alias("simple_margin_pct"))
    weighted = F.when((F.col("net_revenue") > 0) & (F.col("__nm") == F.col("__n")),
                      F.col("__mr") / F.col("net_revenue"))
    return agg.select("product_type", F.round("net_revenue", 1).alias("net_revenue"),
                      F.round(weighted, 1).alias("weighted_margin_pct"),
                      F.round("simple_margin_pct", 1).alias("simple_margin_pct"))


def by_margin_sign(df: DataFrame, sign: str, margin: str = "margin_on_price_pct") -> DataFrame:
    """Loss-making (``sign="negative"``) or profitable (``"positive"``) rows; NULL and 0 excluded."""
    cond = F.col(margin) < 0 if sign == "negative" else F.col(margin) > 0
    return df.filter(cond)


def price_review(listed: DataFrame) -> DataFrame:
    """Suspect prices with their net-to-cost coefficient (2 decimals, NULL for zero cost)."""
    return listed.filter(F.col("price_suspect")).select(
        "product_id", "price", "net_price", "purchase_price",
        F.round(F.try_divide(F.col("net_price"), F.col("purchase_price")), 2).alias("coefficient"))


def price_review_counts(listed: DataFrame) -> DataFrame:
    return listed.agg(F.count_if(F.col("price_suspect")).alias("suspect"),
                      F.count_if(~F.col("price_suspect")).alias("conforming"))


def web_flag_conflicts(catalog: DataFrame) -> DataFrame:
    """Products flagged for web sale without a web match, and products flagged off the web that have one."""
    problem = (F.when((F.col("onsale_web") == 1) & F.col("sku").isNull(), "not_in_shop")
               .when((F.col("onsale_web") == 0) & F.col("sku").isNotNull(), "not_for_sale"))
    return catalog.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "product_id", "problem", "id_web", "stock_value", "total_sales")
