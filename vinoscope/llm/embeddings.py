"""Near-duplicate vectors: random-hyperplane buckets, exact cosines, connected groups.

The signs of a vector's products with random hyperplanes give one short hash per table;
vectors at a small angle share the hash of some table almost surely. Vectors that meet in
a bucket are compared by exact cosine. Identical vectors are one node with a count, a
bucket with a single vector is dropped before any vector moves, and a large
bucket is compared in blocks by several tasks. Every link is counted in the first table
that shows it, so counts need no table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinoscope.llm.components import connected_components, merge_roots
from vinoscope.session import materialize, ship_library

#: Hyperplanes of a table (bits of its hash, two bytes) and tables. A pair at cosine 0.93 is missed with
#: probability 0.012, one at 0.98 with less than 0.00001.
BITS, TABLES = 16, 32
SEED = 42
#: Vectors of a bucket that one task compares with each other, about.
BLOCK = 1024
#: Linked pairs looked up in the earlier tables at once.
PAIRS = 1 << 18

BUCKET = ["group", "size", "bucket_table", "hash"]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, NaN or infinite component, and not all zero."""
    v = vector.cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _hashes(vector: Column) -> Column:
    """The hashes of all tables, two bytes each."""
    ship_library()

    @F.arrow_udf("binary")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planes: dict[int, np.ndarray] = {}
        for vectors in batches:
            sizes, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False)
            starts, out = np.cumsum(sizes) - sizes, np.empty(len(sizes), object)
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng(SEED).standard_normal((size, BITS * TABLES))
                rows = np.flatnonzero(sizes == size)
                signs = flat[starts[rows][:, None] + np.arange(size)] @ planes[size] > 0
                out[rows] = [r.tobytes() for r in np.packbits(signs, axis=1)]
            yield pa.array(out, pa.binary())

    return hashes(vector)


def _compare(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, hashes: np.ndarray, side: np.ndarray,
             table: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of one block of a bucket: for each vector the rows it is newly linked to, and a vector it reaches."""
    within = side[0] == 0
    first, second = (np.arange(len(ids)),) * 2 if within else (np.flatnonzero(side < 0), np.flatnonzero(side > 0))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(unit[first] @ unit[second].T >= least)
    a, b = first[a], second[b]
    if within:
        a, b = a[a < b], b[a < b]
    found, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i in range(0, len(a), PAIRS):
        x, y = a[i:i + PAIRS], b[i:i + PAIRS]
        new = ~(hashes[x, :table] == hashes[y, :table]).any(axis=1)
        np.add.at(found, x[new], copies[y[new]])
        np.add.at(found, y[new], copies[x[new]])
        merge_roots(root, x[new], y[new])
    return found, ids[root]


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                 least_cosine: float = 0.93) -> DataFrame:
    """Link vectors of one group whose cosine is at least ``least_cosine``.

    Returns one row per input row: ``<id_col>``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest identifier reachable by links, its own included) and
    ``kept`` (whether that is its own).

    Vectors that are NULL, empty, all zero or hold NULL or non-finite components link
    with nothing, nor do rows with a NULL group; vectors of different length never
    link. Cosines are in double precision. Rows that repeat an identifier count as
    separate rows. Other columns are ignored. An empty table gives an empty result.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.size(vector).alias("size"), vector.alias("vector"),
        F.xxhash64(vector).alias("digest"), F.xxhash64(F.lit(1), vector).alias("digest2"),
        (usable(F.col(vector_col)) & F.col(group_col).isNotNull()).alias("links"))
    same = ["group", "digest", "digest2"]
    nodes = materialize(rows.filter("links and id is not null").groupBy(*same).agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("vector").alias("vector"))
        .withColumn("hashes", _hashes(F.col("vector"))))

    each = F.transform(F.sequence(F.lit(0), F.lit(TABLES - 1)), lambda t: F.substring("hashes", 2 * t + 1, 2))
    entries = nodes.select("node", "group", "size", F.posexplode(each).alias("bucket_table", "hash"))
    crowded = (entries.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
               .select(*BUCKET, F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = entries.join(crowded, BUCKET).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = ["group", "size", "bucket_table", "hash", "low", "high"]
    blocks = (met.select("node", *BUCKET, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), -1).otherwise(1).alias("side"))
              .join(nodes.select("node", "copies", "vector", "hashes"), "node"))
    # A block against itself needs no second copy of its rows; two blocks are compared across only.
    block_id = F.xxhash64(*key).alias("block")
    sorted_blocks = (blocks.select(block_id, "bucket_table", "side", "node", "copies", "vector", "hashes")
                     .repartition("block").sortWithinPartitions("block", "bucket_table"))
    ship_library()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish(table: pa.Table) -> pa.RecordBatch:
            column = lambda name: table[name].combine_chunks().to_numpy(zero_copy_only=False)
            block, side, ids, copies, of = map(column, ("block", "side", "node", "copies", "bucket_table"))
            hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint16).reshape(len(ids), TABLES)
            lists = table["vector"].combine_chunks()
            flat, starts = lists.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
            found, root = np.zeros(len(ids), np.int64), ids.copy()
            edges = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(ids)]
            for i, j in zip(edges[:-1], edges[1:]):
                if j - i > 1:
                    found[i:j], root[i:j] = _compare(ids[i:j], copies[i:j], flat[starts[i]:starts[j]].reshape(j - i, -1),
                                                     hashes[i:j], side[i:j], of[i], least_cosine)
            some = found > 0
            return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, found, root)], ["node", "found", "root"])

        for batch in batches:  # a batch may end within a block; its last block waits for the next batch
            blocks_in = batch["block"].to_numpy()
            if held and held[-1]["block"][0].as_py() != blocks_in[-1] or not held:
                last = int(np.searchsorted(blocks_in, blocks_in[-1]))
                if held or last:
                    yield finish(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = [batch.slice(last)]
            else:
                held.append(batch)
        if held:
            yield finish(pa.Table.from_batches(held))

    found = materialize(sorted_blocks.mapInArrow(compare, "node long, found long, root long"))
    counts = found.groupBy("node").agg(F.sum("found").alias("found"))
    groups = connected_components(found, "node", "root").withColumnRenamed("node", "member")
    known = (nodes.select(*same, "node", "copies").join(counts, "node", "left")
             .join(groups, F.col("node") == F.col("member"), "left")
             .select(*[F.col(c).alias(f"its_{c}") for c in same], F.coalesce("component", "node").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links")))
    matches = [F.col(c) == F.col(f"its_{c}") for c in same]
    thin = rows.select("id", *same, "links")
    component = F.coalesce("component", "id")
    return thin.join(known, matches[0] & matches[1] & matches[2] & F.col("links"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))
