"""vinoscope: catalog, stock and sales analytics for a wine and spirits merchant on Spark.

The package cleans and reconciles the ERP stock extract, the web shop export and
their link table; derives per-product KPIs; validates the catalog against a
contract and quarantines failing rows; detects price typing errors and scores the
detectors; and triages technology-watch feeds in batch or with Structured
Streaming.

Layout:
    sources/    readers and writers with declared schemas
    functions/  Column -> Column formulas (KPIs, text cleaning, scoring, hashing)
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs taking (spark, source_dir) and returning a DataFrame
    streaming/  the incremental feed digest
"""

__version__ = "0.1.0"
