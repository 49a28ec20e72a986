"""Price-error detector jobs and the seeded detector comparison."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.operators import catalog as cat
from vinoscope.operators import detect, evaluate
from vinoscope.operators.iforest import isolation_forest
from vinoscope.operators.joins import listed
from vinoscope.operators.lof import local_outlier_factor
from vinoscope.operators.quartile_store import store_quartiles, stored_fences
from vinoscope.plans.catalog_jobs import EVALUATION_BASE_SQL, catalog_frame, with_catalog
from vinoscope.session import materialize, run_dir
from vinoscope.sources.extracts import read_extracts

METHODS = ["zscore", "iqr", "log_zscore", "isolation_forest", "lof", "gross_ratio", "hybrid"]
#: Rows of the detector comparison that one task judges, about.
TASK_ROWS = 500_000


def base_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = read_extracts(spark, source_dir)
    return cat.evaluation_base(ex.erp, ex.web, ex.links)


def zscore_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return detect.zscore_flag(base_frame(spark, source_dir), "price").select("product_id", "price", "flag")


def iqr_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return detect.iqr_flag(base_frame(spark, source_dir), "price").select("product_id", "price", "flag")


def approx_iqr_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return detect.iqr_flag(base_frame(spark, source_dir), "price", method="approx", keep_fences=True).select(
        "product_id", "price", "flag", "fence_low", "fence_high")


def log_zscore_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return detect.log_zscore_flag(base_frame(spark, source_dir), "price").select("product_id", "price", "flag")


def family_iqr_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    base = base_frame(spark, source_dir)
    return detect.iqr_flag(base, "price", by=["product_type"]).select("product_id", "product_type", "price", "flag")


def stored_family_fences_job(spark: SparkSession, source_dir: str, store: str | None = None,
                             day: dt.date | None = None) -> DataFrame:
    """Flag prices outside their family's fences over all days in ``store``, after adding this extract as ``day``.

    Run daily with the same ``store``, it reads the new extract and one small sketch per family and earlier day. By
    default the store is new and the day is today.
    """
    base = base_frame(spark, source_dir)
    store = store or run_dir(spark, "price-quartiles")
    store_quartiles(base, "price", ["product_type"], day or dt.date.today(), store)
    fences = stored_fences(spark, store, ["product_type"]).drop("n", "q1", "q3")
    return detect.flag_outside(base, "price", fences, ["product_type"], keep_fences=True).select(
        "product_id", "product_type", "price", "flag", "fence_low", "fence_high")


def gross_ratio_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return detect.gross_ratio_flag(base_frame(spark, source_dir)).select(
        "product_id", "price", "purchase_price", "flag")


def upper_outlier_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return detect.upper_outliers(listed(catalog_frame(spark, source_dir)), "price")


def price_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return detect.price_features(base_frame(spark, source_dir)).select("product_id", "features")


def isolation_forest_flags_job(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    feats = detect.price_features(base_frame(spark, source_dir)).select("product_id", "features")
    return isolation_forest(feats, seed=seed).select("product_id", "score", "flag")


def lof_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feats = detect.price_features(base_frame(spark, source_dir)).select("product_id", "features")
    return local_outlier_factor(feats).select("product_id", "lof", "flag")


def hybrid_flags_job(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    base = base_frame(spark, source_dir)
    feats = detect.price_features(base).select("product_id", "price", "purchase_price", "features")
    forest = isolation_forest(feats, seed=seed, out="forest_flag")
    return detect.gross_ratio_flag(forest, out="ratio_flag").select(
        "product_id", (F.col("ratio_flag") | F.col("forest_flag")).alias("flag"))


def inject_price_errors_job(spark: SparkSession, source_dir: str, seeds: Sequence[int] = (42,),
                            n: int = 40) -> DataFrame:
    inj = evaluate.inject_errors(base_frame(spark, source_dir), "product_id", n, seeds)
    return inj.select("seed", "product_id", "price_before", "price", "purchase_price", "total_sales",
                      "is_error", "error_type")


def score_ratio_rule_job(spark: SparkSession, source_dir: str) -> DataFrame:
    inj = inject_price_errors_job(spark, source_dir, (42,))
    return evaluate.score_flags(detect.gross_ratio_flag(inj))


def detector_flags(corrupted: DataFrame, forest_seed: int = 42) -> DataFrame:
    """``seed, product_id, is_error, error_type`` and a flag column for each of the seven methods.

    Every method is fitted per seed (``by=["seed"]``) on the same corrupted table.
    """
    by = ["seed"]
    keep = ["seed", "product_id", "is_error", "error_type"]
    flags = detect.zscore_flag(corrupted, "price", by=by, out="zscore")
    flags = detect.log_zscore_flag(flags, "price", by=by, out="log_zscore")
    flags = detect.flag_outside(flags, "price", detect.iqr_fences(corrupted, "price", by=by), by, out="iqr")
    flags = detect.price_features(detect.gross_ratio_flag(flags, out="gross_ratio"), by=by, unscaled="raw")
    # The forest and the outlier factor read the features several times.
    flags = materialize(flags.select(*keep, "zscore", "log_zscore", "iqr", "gross_ratio", "features", "raw"))
    flags = isolation_forest(flags, by=by, seed=forest_seed, out="isolation_forest").drop("score", "features")
    flags = flags.withColumn("hybrid", F.col("gross_ratio") | F.col("isolation_forest"))
    # The corrupted tables differ in a few prices, so the outlier factor searches neighbours once for all seeds.
    return local_outlier_factor(flags, "raw", by=by, out="lof", score="factor", versions=True).select(*keep, *METHODS)


def detector_tables(spark: SparkSession, source_dir: str, seeds: Sequence[int] = tuple(range(20)),
                    n: int = 40) -> dict[str, DataFrame]:
    """Inject once per seed, flag with all methods, and derive the three comparison tables."""
    base = materialize(base_frame(spark, source_dir))
    # Each product becomes a row per seed, which is more than the few tasks of the base table should hold.
    # Products of close prices stay together, as forests score close rows faster.
    tasks = max(spark.sparkContext.defaultParallelism, base.count() * len(seeds) // TASK_ROWS)
    corrupted = materialize(evaluate.inject_errors(base.repartitionByRange(tasks, "price", "product_id"), "product_id", n, seeds))
    flags = materialize(detector_flags(corrupted))
    methods = F.inline(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("flag")) for m in METHODS]))
    flags = flags.select("seed", "product_id", "is_error", "error_type", methods)
    per_seed = evaluate.score_flags(flags, by=["seed", "method"])
    return {"flags": flags, "per_seed": per_seed, "benchmark": evaluate.summarise_scores(per_seed),
            "recall_by_type": evaluate.recall_by_error_type(flags)}


def detector_scores_by_seed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return detector_tables(spark, source_dir)["per_seed"]


def detector_benchmark_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole comparison: writes the per-seed table and the summary, returns the summary."""
    tables = detector_tables(spark, source_dir)
    out_dir = out_dir or run_dir(spark, "detector-benchmark")
    tables["per_seed"].coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "scores_by_seed"))
    tables["benchmark"].coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "benchmark"))
    return spark.read.parquet(os.path.join(out_dir, "benchmark"))


def detector_acceptance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which detectors find enough errors with few enough false alerts to be used."""
    return evaluate.acceptance(detector_tables(spark, source_dir)["benchmark"])


def detector_recall_by_error_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return detector_tables(spark, source_dir)["recall_by_type"]


# ---------------------------------------------------------------- the same results in SQL

_BASE = f"WITH base AS ({EVALUATION_BASE_SQL})"

ZSCORE_FLAGS_SQL = _BASE + """
, s AS (SELECT avg(price) AS m, stddev_samp(price) AS sd FROM base)
SELECT product_id, price, coalesce(CASE WHEN sd > 0 THEN abs(price - m) / sd > 3 END, false) AS flag FROM base, s
"""

LOG_ZSCORE_FLAGS_SQL = _BASE + """
, l AS (SELECT product_id, price, ln(CASE WHEN price < 0.01 THEN 0.01 ELSE price END) AS x FROM base),
s AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM l)
SELECT product_id, price, coalesce(CASE WHEN sd > 0 THEN abs(x - m) / sd > 3 END, false) AS flag FROM l, s
"""

IQR_FLAGS_SQL = _BASE + """
, q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM base)
SELECT product_id, price,
       coalesce(price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1), false) AS flag FROM base, q
"""

FAMILY_IQR_FLAGS_SQL = _BASE + """
, q AS (SELECT product_type, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
        FROM base GROUP BY product_type)
SELECT product_id, base.product_type, price,
       coalesce(price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1), false) AS flag
FROM base LEFT JOIN q ON base.product_type IS NOT DISTINCT FROM q.product_type
"""

GROSS_RATIO_FLAGS_SQL = _BASE + """
SELECT product_id, price, purchase_price,
       coalesce(CASE WHEN purchase_price = 0 THEN price <> 0
                     ELSE price / purchase_price <= 1.05 OR price / purchase_price > 3.0 END, false) AS flag
FROM base
"""

UPPER_OUTLIER_REPORT_SQL = with_catalog("""
, v AS (SELECT price AS x FROM catalog WHERE sku IS NOT NULL AND price IS NOT NULL),
s AS (SELECT avg(x) AS mean, stddev_samp(x) AS std, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT mean, std, (SELECT min(x) FROM v WHERE (x - mean) / std > 3) AS min_price_z_over_3, q1, q3,
       q3 + 1.5 * (q3 - q1) AS upper_fence, (SELECT count(*) FROM v WHERE x > q3 + 1.5 * (q3 - q1)) AS rows_above
FROM s
""")


def _hash(salt: str) -> str:
    return f"CAST(('0x' || substr(md5(concat_ws(':', seed, '{salt}', product_id)), 1, 15)) AS BIGINT)"


INJECT_PRICE_ERRORS_SQL = _BASE + f"""
, x AS (SELECT 42 AS seed, * FROM base),
r AS (SELECT *, row_number() OVER (PARTITION BY seed ORDER BY {_hash('pick')}, product_id) AS rk,
             {_hash('type')} % 4 AS t FROM x),
d AS (SELECT *, CAST(CAST(round(price * 100) AS BIGINT) AS VARCHAR) AS digits FROM r),
c AS (SELECT *, CASE WHEN rk <= 40 THEN t END AS tt,
             CASE WHEN length(digits) < 3 THEN lpad(digits, 3, '0') ELSE digits END AS cents FROM d)
SELECT CAST(seed AS INTEGER) AS seed, product_id, price AS price_before,
       CASE WHEN tt IS NULL THEN price
            ELSE round(CASE tt WHEN 0 THEN price * 10 WHEN 1 THEN price / 10
                       WHEN 2 THEN CAST(substr(cents, 2, 1) || substr(cents, 1, 1) || substr(cents, 3) AS BIGINT)
                                   / 100.0
                       ELSE purchase_price END, 2) END AS price,
       purchase_price, total_sales, tt IS NOT NULL AS is_error,
       CASE tt WHEN 0 THEN 'times_10' WHEN 1 THEN 'over_10' WHEN 2 THEN 'digit_swap' WHEN 3 THEN 'cost_copied' END
         AS error_type
FROM c
"""

SCORE_RATIO_RULE_SQL = f"""
WITH inj AS ({INJECT_PRICE_ERRORS_SQL}),
f AS (SELECT is_error, coalesce(CASE WHEN purchase_price = 0 THEN price <> 0
                     ELSE price / purchase_price <= 1.05 OR price / purchase_price > 3.0 END, false) AS flag FROM inj),
c AS (SELECT count(*) FILTER (WHERE flag) AS detected, count(*) FILTER (WHERE flag AND is_error) AS tp,
             count(*) FILTER (WHERE flag AND NOT is_error) AS fp, count(*) FILTER (WHERE NOT flag AND is_error) AS fn
      FROM f),
p AS (SELECT *, coalesce(tp / NULLIF(tp + fp, 0), 0) AS pr, coalesce(tp / NULLIF(tp + fn, 0), 0) AS re FROM c)
SELECT detected, tp, fp, fn, round(pr, 3) AS precision, round(re, 3) AS recall,
       round(coalesce(2 * pr * re / NULLIF(pr + re, 0), 0), 3) AS f1
FROM p
"""
