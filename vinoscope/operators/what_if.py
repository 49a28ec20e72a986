"""How results depend on the catalog's assumptions, rules and months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinoscope.functions import kpi
from vinoscope.operators.evaluate import swap_first_digits
from vinoscope.operators.ranking import global_running

#: Name, VAT rate, months that the sales cover, and whether products with a negative price count.
SCENARIOS = [
    ("base", kpi.VAT_RATE, kpi.SALES_MONTHS, True),
    ("sales_12_months", kpi.VAT_RATE, 12.0, True),
    ("negative_prices_excluded", kpi.VAT_RATE, kpi.SALES_MONTHS, False),
    ("price_without_vat", 0.0, kpi.SALES_MONTHS, True),
]
LONG_COVERAGE = 12
MEASURES = ["price", "purchase_price", "total_sales", "stock_quantity", "stock_value", "months_of_stock"]


def sensitivity(catalog: DataFrame, negative_price: str = "negative_price",
                scenarios: Sequence[tuple[str, float, float, bool]] = SCENARIOS) -> DataFrame:
    """The headline conclusions over listed products under each scenario, all from one pass over the catalog.

    ``negative_price`` tells whether the price was negative before it was repaired.
    """
    totals, rows = [], []
    for i, (name, vat, months, negatives) in enumerate(scenarios):
        counts = F.lit(True) if negatives else ~F.coalesce(F.col(negative_price), F.lit(False))
        net = kpi.net_price("price", vat)
        long = counts & (kpi.months_of_stock("stock_quantity", "total_sales", months) > LONG_COVERAGE)
        figures = {
            "net_revenue": F.sum(F.when(counts, net * F.col("total_sales"))),
            "mean_margin_on_price_pct": F.avg(F.when(counts, kpi.margin_on_price_pct(net, "purchase_price"))),
            "products_over_12_months": F.count_if(long),
            "stock_value_over_12_months": F.sum(F.when(long, kpi.stock_value("stock_quantity", "purchase_price"))),
            "suspect_products": F.count_if(counts & kpi.ratio_flag(net, "purchase_price")),
        }
        totals += [agg.alias(f"{f}_{i}") for f, agg in figures.items()]
        rows.append(F.struct(F.lit(name).alias("scenario"), *[F.col(f"{f}_{i}").alias(f) for f in figures]))
    return catalog.filter(F.col("sku").isNotNull()).agg(*totals).select(F.inline(F.array(*rows)))


def price_hypotheses(catalog: DataFrame, low: float = kpi.RATIO_LOW, high: float = kpi.RATIO_HIGH,
                     vat: float = kpi.VAT_RATE) -> DataFrame:
    """For each suspect price, the typing slips whose undoing brings the price back into the usual band.

    Nothing is corrected: ``suggested_price`` is for the buyer to confirm.
    """
    price, slips = F.col("price"), F.array(*[F.struct(F.lit(name).alias("slip"), undone.alias("suggested_price")) for name, undone in (
        ("over_10", F.col("price") * 10), ("times_10", F.col("price") / 10), ("digit_swap", swap_first_digits(F.col("price"))))])
    suspects = catalog.filter(F.col("price_suspect") & (F.col("purchase_price") > 0))
    undone = suspects.select("product_id", price, "purchase_price", F.inline(slips))
    coefficient = kpi.net_price("suggested_price", vat) / F.col("purchase_price")
    return undone.withColumn("coefficient", coefficient).filter((F.col("coefficient") > low) & (F.col("coefficient") <= high)).select(
        "product_id", "slip", "price", "purchase_price", "suggested_price", "coefficient")


def _flags(price: str, low: float, high: float) -> Column:
    ratio = kpi.net_price(price) / F.col("purchase_price")
    return F.coalesce((ratio <= low) | (ratio > high), F.lit(False))


def calibrate_bounds(base: DataFrame, corrupted: DataFrame, lows: Sequence[float], highs: Sequence[float]) -> DataFrame:
    """What the ratio rule flags in ``base`` with each pair of bounds, and how well it finds the errors put into ``corrupted``.

    ``corrupted`` has one copy of the table per ``seed`` with ``is_error``. All pairs are counted in one pass over each table.
    Precision and recall are rounded to 3 digits per seed, then averaged.
    """
    pairs = [(low, high) for low in lows for high in highs]
    one = base.agg(*[F.count_if(_flags("price", *p)).alias(f"flagged_{i}") for i, p in enumerate(pairs)])
    flagged = one.select(F.inline(F.array(*[F.struct(F.lit(i).alias("pair"), F.col(f"flagged_{i}").alias("flagged")) for i in range(len(pairs))])))
    hits = [F.count_if(_flags("price", *p) & truth).alias(f"{name}_{i}")
            for i, p in enumerate(pairs) for name, truth in (("tp", F.col("is_error")), ("fp", ~F.col("is_error")))]
    seeds = corrupted.groupBy("seed").agg(F.count_if("is_error").alias("errors"), *hits).select("errors", F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.lit(float(low)).alias("ratio_min"), F.lit(float(high)).alias("ratio_max"),
                 F.col(f"tp_{i}").alias("tp"), F.col(f"fp_{i}").alias("fp")) for i, (low, high) in enumerate(pairs)])))
    ratio = lambda of: F.round(F.coalesce(F.try_divide(F.col("tp").cast("double"), of), F.lit(0.0)), 3)
    means = seeds.groupBy("pair", "ratio_min", "ratio_max").agg(
        F.avg(ratio(F.col("tp") + F.col("fp"))).alias("mean_precision"), F.avg(ratio(F.col("errors"))).alias("mean_recall"),
        F.avg("fp").alias("mean_fp"))
    return means.join(flagged, "pair").select("ratio_min", "ratio_max", "flagged", "mean_precision", "mean_recall", "mean_fp")


def after_sales(catalog: DataFrame) -> DataFrame:
    """The catalog once its month of sales has left the stock: what next month starts with if nothing is bought."""
    sold = F.greatest(F.coalesce("total_sales", F.lit(0.0)), F.lit(0.0))
    left = F.greatest(F.col("stock_quantity") - sold, F.lit(0.0))
    return catalog.withColumn("stock_quantity", F.when(F.col("stock_quantity").isNotNull(), left)).withColumns({
        "stock_value": kpi.stock_value("stock_quantity", "purchase_price"),
        "months_of_stock": kpi.months_of_stock("stock_quantity", "total_sales")})


def drift(earlier: DataFrame, later: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per measure, its missing values in two catalogs and the distance between its distributions.

    The distance (Kolmogorov-Smirnov) is the largest difference between the shares of values up to any number: from 0 to 1,
    NULL if either catalog has no value. The catalogs need not hold the same products.
    """
    def stacked(df: DataFrame, side: int) -> DataFrame:
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return df.select(F.inline(values)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).select(
            "measure", "value", *[(F.col("n") if i == side else F.lit(0).cast("bigint")).alias(c) for i, c in enumerate("ab")])

    counts = stacked(earlier, 0).unionByName(stacked(later, 1)).groupBy("measure", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    ranked = global_running(counts, [("measure", True), ("value", True)], ["a", "b"])
    known = F.col("value").isNotNull()  # NULLs come first within a measure
    sizes = ranked.groupBy("measure").agg(
        *[F.sum(F.when(~known, F.col(c))).alias(f"missing_{c}") for c in "ab"],
        *[F.sum(F.when(known, F.col(c))).alias(f"n_{c}") for c in "ab"],
        *[F.min(F.when(known, F.col(f"run_{c}") - F.col(c))).alias(f"before_{c}") for c in "ab"])
    share = {c: F.try_divide((F.col(f"run_{c}") - F.col(f"before_{c}")).cast("double"), F.col(f"n_{c}")) for c in "ab"}
    apart = ranked.join(F.broadcast(sizes), "measure").groupBy("measure").agg(
        *[F.coalesce(F.first(f"missing_{c}"), F.lit(0)).alias(f"{name}_missing") for c, name in (("a", "earlier"), ("b", "later"))],
        F.max(F.when(known, F.abs(share["a"] - share["b"]))).alias("distance"))
    names = earlier.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return names.join(apart, "measure", "left").select(
        "measure", *[F.coalesce(F.col(f"{n}_missing"), F.lit(0)).cast("bigint").alias(f"{n}_missing") for n in ("earlier", "later")], "distance")
