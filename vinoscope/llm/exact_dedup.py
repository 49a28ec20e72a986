"""Exact de-duplication by merging sorted runs of digests in a tree.

Every partition sorts the digests of its texts into a run and keeps one entry per
digest. Runs then meet in rounds, ``fan_in`` at a time, and each round merges equal
digests into one entry, until a single level holds one entry per distinct text. No
task sees more than ``runs`` entries of a text, however many copies it has, and
only digests and identifiers are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinoscope.session import materialize

#: Columns that must all agree for two texts to count as equal, at every level.
DIGEST = ["sha256", "xxh64", "n_bytes"]


def _best(identifier: Column, keep: str) -> Column:
    """The entry's retained identifier; NULL identifiers lose to any other."""
    if keep == "largest":
        return F.max(F.struct(identifier.isNotNull().alias("known"), identifier.alias("id")))
    return F.min(F.struct(identifier.isNull().alias("unknown"), identifier.alias("id")))


def group_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                      runs: int = 64, fan_in: int = 4) -> DataFrame:
    """Group documents whose texts are identical and choose the one that stays.

    Returns one row per input row: ``<id_col>``, ``keep_id`` (the identifier that
    stays), ``group_size`` (rows with this text), ``kept`` and ``text_sha256``.
    Other columns of ``docs`` are ignored, whatever their names.

    NULL texts count as empty. ``keep`` is ``"smallest"`` or ``"largest"``. Rows that
    repeat an identifier share its decision; a NULL identifier stays only where
    all rows of the text have none. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("sha256"), F.xxhash64(text).alias("xxh64"),
        F.octet_length(text).alias("n_bytes"), F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run")))

    # A struct-typed extreme makes Spark sort each run by digest and merge the sorted runs.
    first = rows.groupBy("run", *DIGEST).agg(_best(F.col("id"), keep).alias("best"), F.count(F.lit(1)).alias("n"))
    level, width = first, runs
    extreme = F.max if keep == "largest" else F.min
    while width > 1:
        width = -(-width // fan_in)
        level = (level.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), *DIGEST)
                 .agg(extreme("best").alias("best"), F.sum("n").alias("n")))

    # The answer returns the way it came: to the first runs, then to their rows, so no key is hot.
    answer = level.select(*DIGEST, F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"))
    by_run = first.select("run", *DIGEST).join(answer, DIGEST)
    return rows.join(by_run, ["run", *DIGEST]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))
