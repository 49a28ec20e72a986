"""Mix sources to target weights with nested hash thresholds.

Every document has a fixed hash. A source's documents below a hash threshold make
its share of the mix, so a smaller target always takes a subset of a larger one
and a rerun takes the same documents. Thresholds come from histograms of tokens by
source and hash bucket: the bucket where the running total crosses the budget is
split again, twice, and all others are decided whole. No document is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinoscope.session import materialize

#: Bits of the document hash, and how many of them each of the three histograms resolves.
HASH_BITS, LEVEL_BITS = 60, (12, 12, 36)
#: Rows of one source are dealt over this many keys where they meet their threshold.
SALTS = 64


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than space, tab and line breaks; 0 for NULL."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+", "")
    return F.length(F.regexp_replace(trimmed, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")).cast("long")


def share_by_weight(sources: DataFrame, total: Column, max_repeat: float) -> DataFrame:
    """Add ``target``: each source's share of the ``total`` by ``weight``, at most ``max_repeat`` times its ``source_size``.

    What a limited source cannot take is shared among the others by weight, until none
    is above its limit. ``sources`` has one row per source.
    """
    limit = F.col("source_size") * F.lit(float(max_repeat))
    ranked = sources.withColumn("__limit", limit).withColumn("__full_at", limit / F.col("weight"))
    order = Window.orderBy("__full_at", F.col("source").asc_nulls_last())
    before, onward = (order.rowsBetween(Window.unboundedPreceding, -1),
                      order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Sources fill up in this order; the first that does not sets the rate for all after it.
    rate = (total - F.coalesce(F.sum("__limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    rated = ranked.withColumn("__rate", F.when(F.col("__full_at") > rate, rate))
    rated = rated.withColumn("__rate", F.first("__rate", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (rated.withColumn("target", F.least(F.coalesce(F.col("__rate") * F.col("weight"), F.col("__limit")), F.col("__limit")))
            .drop("__limit", "__full_at", "__rate"))


def cycle_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight`` to one row per source: ``weights`` in turn, by source name in code point order, NULL last."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))


def _same_source() -> Column:
    """Join condition: ``source`` of the left side is ``of`` of the right; NULL is a source too."""
    return F.col("source").eqNullSafe(F.col("of"))


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """The hash below which each source's documents sum nearest to its ``budget``.

    ``rows``: ``source, size, hash``; ``budgets``: ``source, budget``. Returns ``source,
    threshold``. The last histogram has one bucket per hash, so the result is off
    by at most half of the document at the boundary.
    """
    undecided, low = rows, HASH_BITS
    left = budgets.select(F.col("source").alias("of"), "budget")
    for bits in LEVEL_BITS:
        low -= bits
        cells = undecided.groupBy("source", F.shiftright("hash", low).alias("cell")).agg(F.sum("size").alias("cell_size"))
        run = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        sums = (cells.join(left, _same_source(), "inner")
                .withColumn("before", F.coalesce(F.sum("cell_size").over(run), F.lit(0))))
        crossed = sums.filter((F.col("before") <= F.col("budget"))
                              & (F.col("before") + F.col("cell_size") > F.col("budget")))
        if low == 0:
            nearer_with = (F.col("budget") - F.col("before")) * 2 >= F.col("cell_size")
            return crossed.select("source", (F.col("cell") + nearer_with.cast("long")).alias("threshold"))
        boundary = materialize(crossed.select("of", F.col("cell").alias("at"), (F.col("budget") - F.col("before")).alias("budget")))
        undecided = rows.join(boundary, _same_source() & (F.shiftright("hash", low) == F.col("at")), "left_semi")
        left = boundary.drop("at")
    raise ValueError("the levels must resolve all bits of the hash")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0, max_repeat: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often each document enters a mix of ``share`` times all words.

    Returns one row per input row: ``<id_col>``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words its source should give), ``copies`` (times the
    mix takes the document, at most ``max_repeat`` rounded up) and ``taken`` (size
    times copies). A source's taken words miss its target by at most half of one
    document.

    Weights are dealt to the sources in turn, see :func:`cycle_weights`. A NULL source
    is a source of its own; NULL or blank texts have size 0 and are not taken
    twice. Rows equal in identifier and text share their decision. Other columns
    are ignored. An empty table gives an empty result.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS)
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size"), hashed.alias("hash")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    sizes = sizes.withColumn("__total", total)
    targets = share_by_weight(cycle_weights(sizes, weights), F.col("__total"), max_repeat)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = materialize(targets.select("source", "source_size", "target", whole.cast("int").alias("whole"))
                          .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")))

    cuts = hash_thresholds(rows, targets.filter(F.col("budget") > 0).select("source", "budget"))
    plan = targets.join(cuts.withColumnRenamed("source", "of"), _same_source(), "left").drop("of")
    plan = (plan.withColumnRenamed("source", "of")
            .withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    dealt = rows.withColumn("salt", F.pmod("hash", F.lit(SALTS)).cast("int"))
    copies = F.col("whole") + F.coalesce((F.col("hash") < F.col("threshold")).cast("int"), F.lit(0))
    return (dealt.join(plan, (F.col("salt") == F.col("deal")) & _same_source())
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies"),
                    (F.col("size") * copies).alias("taken")))
