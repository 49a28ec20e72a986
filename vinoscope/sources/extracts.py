"""Readers for the three product extracts and the feed tables, with declared schemas.

Every source is read with an explicit schema: types never depend on inference,
and join keys arrive as the types the joins expect (web ids as text). Floating
NaN is turned into NULL at the source so that later comparisons follow SQL
three-valued logic.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERP_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("onsale_web", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stock_quantity", T.LongType()),
    T.StructField("stock_status", T.StringType()),
    T.StructField("purchase_price", T.DoubleType()),
])

LINKS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("id_web", T.StringType()),
])

WEB_SCHEMA = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("post_type", T.StringType()),
    T.StructField("tax_status", T.StringType()),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_order", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("xml", T.StringType()),
])

SEEN_SCHEMA = T.StructType([
    T.StructField("link", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
])

LABELS_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("relevant", T.BooleanType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("term_order", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "erp_products": ERP_SCHEMA,
    "product_links": LINKS_SCHEMA,
    "web_export": WEB_SCHEMA,
    "feed_payloads": PAYLOAD_SCHEMA,
    "feed_seen": SEEN_SCHEMA,
    "feed_labels": LABELS_SCHEMA,
    "feed_lexicon": LEXICON_SCHEMA,
}


@dataclass(frozen=True)
class Extracts:
    """The three raw product extracts."""

    erp: DataFrame
    links: DataFrame
    web: DataFrame


def _nan_to_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols: list[Column] = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside ``source_dir`` (``<name>.<format>``)."""
    return os.path.join(source_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read one named table of ``source_dir`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(table_path(source_dir, name, fmt))
    return _nan_to_null(df, schema)


def read_extracts(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Extracts:
    """Load the ERP, link and web extracts untransformed (Parquet or CSV)."""
    return Extracts(
        erp=read_table(spark, source_dir, "erp_products", fmt),
        links=read_table(spark, source_dir, "product_links", fmt),
        web=read_table(spark, source_dir, "web_export", fmt),
    )
