"""Per-product KPI formulas as Column -> Column functions.

All divisions use ``try_divide`` so that a zero divisor yields NULL under ANSI
mode instead of raising; a NULL operand propagates to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameters of the catalog job: VAT rate, the sales period in months and the
# net-price-to-cost band outside which a price is suspect.
VAT_RATE = 0.20
SALES_MONTHS = 1.0
RATIO_LOW = 1.05
RATIO_HIGH = 3.0


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def net_price(price: Column | str, vat: float = VAT_RATE) -> Column:
    """Price without VAT: ``price / (1 + vat)``."""
    return _c(price) / F.lit(1.0 + vat)


def net_revenue(price: Column | str, units: Column | str, vat: float = VAT_RATE) -> Column:
    """Net price times units sold; NULL for a product with no web match."""
    return net_price(price, vat) * _c(units)


def margin_on_price_pct(net: Column | str, cost: Column | str) -> Column:
    """Gross margin on the net price: ``(net - cost) / net * 100``."""
    return F.try_divide(_c(net) - _c(cost), _c(net)) * F.lit(100.0)


def margin_on_cost_pct(net: Column | str, cost: Column | str) -> Column:
    """Markup on cost: ``(net - cost) / cost * 100``."""
    return F.try_divide(_c(net) - _c(cost), _c(cost)) * F.lit(100.0)


def months_of_stock(stock: Column | str, units: Column | str, months: float = SALES_MONTHS) -> Column:
    """Months needed to sell the stock at the period's rate.

    No sales gives NULL, never 0; no stock with sales gives 0.
    """
    return F.try_divide(_c(stock), F.try_divide(_c(units), F.lit(float(months))))


def stock_value(stock: Column | str, cost: Column | str) -> Column:
    """Stock valued at cost."""
    return _c(stock) * _c(cost)


def ratio_flag(price: Column | str, cost: Column | str, lo: float = RATIO_LOW, hi: float = RATIO_HIGH) -> Column:
    """True when ``price / cost`` is ``<= lo`` or ``> hi``; zero cost flags a non-zero price.

    A NULL input gives false, so the flag is never NULL.
    """
    p, c = _c(price), _c(cost)
    r = F.try_divide(p, c)
    out = F.when(c == 0, p != 0).otherwise((r <= F.lit(lo)) | (r > F.lit(hi)))
    return F.coalesce(out, F.lit(False))


def price_suspect(price: Column | str, cost: Column | str, lo: float = RATIO_LOW, hi: float = RATIO_HIGH,
                  vat: float = VAT_RATE) -> Column:
    """Net-price-to-cost ratio out of band (the catalog's rule)."""
    return ratio_flag(net_price(price, vat), cost, lo, hi)


def gross_revenue(price: Column | str, units: Column | str) -> Column:
    """Earlier revenue formula, VAT included: ``price * units``."""
    return _c(price) * _c(units)


def gross_price_margin_pct(price: Column | str, cost: Column | str) -> Column:
    """Earlier margin formula on the VAT-included price; NULL for a zero price."""
    return margin_on_price_pct(price, cost)


def annualised_months_of_stock(stock: Column | str, units: Column | str, no_sales: str = "zero") -> Column:
    """Earlier coverage formula ``stock / (units / 12)``.

    ``no_sales="zero"`` keeps the earlier rule that an infinite coverage (stock
    with no sales) reads 0; ``no_sales="null"`` makes it missing. ``0 / 0`` and
    NULL inputs are missing either way.
    """
    s, u = _c(stock), _c(units)
    base = F.try_divide(s, F.try_divide(u, F.lit(12.0)))
    if no_sales == "zero":
        return F.when((u == 0) & (s > 0), F.lit(0.0)).otherwise(base)
    return base
