"""Bring together what differs only in spelling: web ids in the link table, and product families."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinoscope.session import ship_library


def plain_id(id_web: Column) -> Column:
    """A web id without outer white space, then without the ``.0`` that a spreadsheet adds to a number."""
    return F.regexp_replace(F.regexp_replace(id_web, r"(?U)^\s+|\s+$", ""), r"^([0-9]+)\.0$", "$1")


def repair_links(links: DataFrame, skus: DataFrame) -> DataFrame:
    """Add ``repaired_id_web`` and ``repaired`` to the link table.

    An id that matches no ``sku`` as it is, but does in its plain form, takes that form. All others stay, so no link that
    matched before changes, and a repaired table needs no repair. Only distinct odd spellings are looked up.
    """
    known = skus.select("sku").distinct()
    odd = links.select("id_web", plain_id(F.col("id_web")).alias("plain")).filter("id_web != plain").distinct()
    repairs = (odd.join(known, odd["id_web"] == known["sku"], "left_anti").join(known, F.col("plain") == known["sku"], "left_semi")
               .select(F.col("id_web").alias("odd_id"), "plain"))
    repaired = F.col("plain").isNotNull()
    return links.join(repairs, F.col("id_web") == F.col("odd_id"), "left").select(
        *links.columns, F.coalesce("plain", "id_web").alias("repaired_id_web"), repaired.alias("repaired"))


def repair_gain(repaired: DataFrame, skus: DataFrame, erp: DataFrame) -> DataFrame:
    """One row: ERP products with a web match before and after the repair, and the difference."""
    known = skus.select("sku").distinct()
    linked = repaired.join(erp.select("product_id").distinct(), "product_id", "left_semi")
    matched = linked.join(known, F.col("repaired_id_web") == F.col("sku"), "left_semi")
    products = matched.groupBy("product_id").agg(F.min("repaired").alias("only_repaired"))
    counts = products.agg(F.count_if(~F.col("only_repaired")).alias("matched_before"), F.count(F.lit(1)).alias("matched_after"))
    return counts.withColumn("gained", F.col("matched_after") - F.col("matched_before"))


def _plain_spelling(text: str) -> str | None:
    letters = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    return " ".join(unicodedata.normalize("NFD", letters.casefold()).split()) or None


def spelling_key(text: Column) -> Column:
    """A text without case, accents and surplus white space; NULL if nothing is left."""
    ship_library()

    @F.pandas_udf("string")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(_plain_spelling, na_action="ignore")

    return keys(text)


def harmonise(values: DataFrame, col: str, out: str = "family", count: str = "products") -> DataFrame:
    """Each distinct non-NULL spelling of ``col``, its number of rows, and the spelling that stands for it.

    Spellings that differ only in case, accents and white space belong together. The most frequent one stands for all, on a tie
    the first in code point order. A blank spelling has none.
    """
    spellings = values.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count))
    keyed = spellings.withColumn("__key", spelling_key(F.col(col)))
    best = keyed.filter(F.col("__key").isNotNull()).groupBy("__key").agg(F.min_by(col, F.struct(-F.col(count), F.col(col))).alias(out))
    return keyed.join(best, "__key", "left").select(col, out, count)
