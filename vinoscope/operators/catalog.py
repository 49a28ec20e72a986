"""The consolidated product catalog: clean, join with checks, derive the KPIs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinoscope.functions import kpi
from vinoscope.operators import clean, joins

CATALOG_COLUMNS = [
    "product_id", "onsale_web", "price", "stock_quantity", "stock_status", "purchase_price",
    "id_web", "sku", "total_sales", "product_type",
    "net_price", "net_revenue", "margin_on_price_pct", "margin_on_cost_pct",
    "months_of_stock", "stock_value", "price_suspect",
]


@dataclass(frozen=True)
class CatalogParams:
    """Parameters of the KPI derivation."""

    vat: float = kpi.VAT_RATE
    months: float = kpi.SALES_MONTHS
    ratio_low: float = kpi.RATIO_LOW
    ratio_high: float = kpi.RATIO_HIGH

    def as_rows(self) -> list[tuple[str, float]]:
        return [("vat_rate", self.vat), ("sales_months", self.months),
                ("ratio_min", self.ratio_low), ("ratio_max", self.ratio_high)]


@dataclass
class CatalogBuild:
    """Result of :func:`build_catalog`: the catalog and its audit outputs."""

    catalog: DataFrame
    register: DataFrame
    web_audit: DataFrame
    coverage: DataFrame
    params: CatalogParams = field(default_factory=CatalogParams)

    def params_frame(self) -> DataFrame:
        return self.catalog.sparkSession.createDataFrame(self.params.as_rows(), "parameter string, value double")


def link_erp(erp: DataFrame, links: DataFrame, validate: str | None = "one_to_one") -> DataFrame:
    """ERP left-joined to the link table on product id, failing on a repeated id."""
    return joins.checked_join(erp, links.select("product_id", "id_web"), "product_id",
                              validate=validate, left_label="erp_products", right_label="product_links")


def attach_web(linked: DataFrame, web_products: DataFrame, validate: str | None = "many_to_one") -> DataFrame:
    """Linked products left-joined to cleaned web rows on ``id_web = sku`` as exact text."""
    return joins.checked_join(linked, web_products, "id_web", "sku", validate=validate,
                              right_label="web_products")


def add_kpis(df: DataFrame, params: CatalogParams = CatalogParams()) -> DataFrame:
    """The seven per-product KPI columns, unrounded."""
    return df.withColumns({
        "net_price": kpi.net_price("price", params.vat),
    }).withColumns({
        "net_revenue": F.col("net_price") * F.col("total_sales"),
        "margin_on_price_pct": kpi.margin_on_price_pct("net_price", "purchase_price"),
        "margin_on_cost_pct": kpi.margin_on_cost_pct("net_price", "purchase_price"),
        "months_of_stock": kpi.months_of_stock("stock_quantity", "total_sales", params.months),
        "stock_value": kpi.stock_value("stock_quantity", "purchase_price"),
        "price_suspect": kpi.ratio_flag("net_price", "purchase_price", params.ratio_low, params.ratio_high),
    })


def build_catalog(erp: DataFrame, web: DataFrame, links: DataFrame, params: CatalogParams = CatalogParams(),
                  keep: Sequence[str] = ()) -> CatalogBuild:
    """Clean the ERP, join it to the web shop with checks and derive the KPIs.

    ``keep`` names further ERP columns to carry into the catalog.

    The checks on the three join keys run as one job before the lazy plan is
    returned; a repeated key raises :class:`JoinCardinalityError`.
    """
    joins.assert_unique([(erp, "product_id", "erp_products"), (links, "product_id", "product_links"),
                         (clean.clean_web(web), "sku", "web_products")])
    cleaned = clean.clean_erp(erp)
    linked = link_erp(cleaned, links, validate=None)
    attached = attach_web(linked, clean.clean_web(web), validate=None)
    catalog = add_kpis(attached, params).select(*CATALOG_COLUMNS, *keep)
    coverage = joins.join_coverage(catalog)
    return CatalogBuild(catalog=catalog, register=clean.correction_register(erp),
                        web_audit=clean.web_filter_audit(web), coverage=coverage, params=params)


def evaluation_base(erp: DataFrame, web: DataFrame, links: DataFrame) -> DataFrame:
    """Clean, matched products with a positive cost; the stored status is not repaired."""
    joins.assert_unique([(erp, "product_id", "erp_products"), (links, "product_id", "product_links"),
                         (clean.clean_web(web), "sku", "web_products")])
    cleaned = erp.transform(clean.fix_price_sign).transform(clean.clamp_stock)
    linked = link_erp(cleaned, links, validate=None)
    attached = attach_web(linked, clean.clean_web(web), validate=None)
    return (attached.filter(F.col("sku").isNotNull() & (F.col("purchase_price") > 0))
                    .select("product_id", "price", "purchase_price", "stock_quantity", "stock_status",
                            "total_sales", "product_type"))
