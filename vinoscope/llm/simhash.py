"""SimHash near-duplicates: fingerprints of word shingles, linked within a few bits.

Texts with few different shingles have fingerprints that differ in few bits. To find
such pairs among many fingerprints, the 64 bits are cut into blocks. Two
fingerprints within ``max_bits`` differ in at most that many blocks, so they agree on
all blocks of some selection, and each selection is a shuffle key. The free bits bound
the number of distinct fingerprints under one key. The fingerprints of a key are
searched with a Gray-order index: sorted by Gray rank, neighbours share most of their
bits; upper nodes hold the bits that all fingerprints below them share, and a pair of
nodes whose shared bits already differ too often is dropped with all below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinoscope.llm.components import connected_components, merge_roots
from vinoscope.session import materialize, ship_library

SEED = 42
BITS = 64
#: Blocks beyond ``max_bits`` that must agree; with 4 more at most 22 bits stay free at 2 bits.
AGREEING = 4
#: Children of a node of the index, and node pairs compared at once.
FAN_OUT, PAIRS = 4, 1 << 18
#: Shingles hashed at once.
SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no words."""
    words = (text or "").encode().lower().split()  # both touch ASCII only
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    last = min(shingle, len(words)) - 1
    starts, stops = [0, *ends[:len(words) - last - 1].tolist()], (ends[last:] - 1).tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_digest
    for i in range(0, len(starts), SHINGLES):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + SHINGLES], stops[i:i + SHINGLES])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int = 3) -> Column:
    """SimHash fingerprint of a text column as a bigint.

    ASCII letters are lower-cased and words are split at spaces, tabs and line breaks.
    Every shingle counts as often as it occurs; a text of fewer words is one
    shingle. A bit is set if it is set in over half of the shingles' XXH64 hashes.
    NULL and blank texts have fingerprint 0.
    """
    ship_library()

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(text)


def gray_order(codes: np.ndarray) -> np.ndarray:
    """Rank of each code in the reflected binary Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def roots_within(codes: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the position of a code of its group that it reaches by links of ``max_bits`` or fewer.

    ``codes`` are unsigned 64-bit and distinct within a group; ``group`` numbers the groups. All
    codes that reach each other get the same position.
    """
    order = np.lexsort((gray_order(codes), group))
    sorted_codes, sorted_group = codes[order], group[order]
    # Levels of the index: the bits set in all and in any code below each node, and its first child.
    levels = [(sorted_codes, sorted_codes, sorted_group, None)]
    while len(levels[-1][0]) > len(np.unique(sorted_group)):
        every, some, of, _ = levels[-1]
        first_of_group = np.r_[0, np.flatnonzero(np.diff(of)) + 1]
        place = np.arange(len(of)) - np.repeat(first_of_group, np.diff(np.r_[first_of_group, len(of)]))
        first = np.flatnonzero(place % FAN_OUT == 0)
        levels.append((np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first), of[first],
                       np.r_[first, len(of)]))
    root = np.arange(len(codes))
    top = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, top, top)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS:
            todo += [(level, a[i:i + PAIRS], b[i:i + PAIRS]) for i in range(0, len(a), PAIRS)]
            continue
        every, some, _, first = levels[level]
        shared = ~(every ^ some)
        near = np.bitwise_count((every[a] ^ every[b]) & shared[a] & shared[b]) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            merge_roots(root, a, b)
            continue
        left, right = first[a], first[b]
        many_left, many_right = first[a + 1] - left, first[b + 1] - right
        each = many_left * many_right
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        wide = np.repeat(many_right, each)
        left, right = np.repeat(left, each) + nth // wide, np.repeat(right, each) + nth % wide
        once = left <= right
        todo.append((level - 1, left[once], right[once]))
    out = np.empty(len(codes), np.int64)
    out[order] = order[root]
    return out


def link_fingerprints(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``code``) within ``max_bits`` of each other.

    Each key's fingerprints come back as links to one of them, not as all their pairs.
    """
    ship_library()
    blocks = max_bits + AGREEING
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept) for kept in combinations(range(blocks), AGREEING)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("selection"), F.col("code").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    groups = (codes.select("code", F.explode(keys).alias("key")).groupBy("key")
              .agg(F.collect_list("code").alias("codes")).filter(F.size("codes") > 1))

    @F.arrow_udf("array<long>")
    def roots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            codes = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            group = np.repeat(np.arange(len(sizes)), sizes)
            linked = codes[roots_within(codes.view(np.uint64), group, max_bits)] if len(codes) else codes
            yield pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(linked, pa.int64()))

    pairs = groups.select(F.explode(F.arrays_zip("codes", roots("codes").alias("roots"))).alias("pair"))
    pairs = pairs.select(F.col("pair").getField("codes").alias("a"), F.col("pair").getField("roots").alias("b"))
    return pairs.filter("a != b").distinct()


def group_near_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of ``max_bits`` or fewer.

    Returns one row per input row: ``<id_col>``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest identifier in the group. Groups follow chains of links.

    Documents without words share fingerprint 0 and are grouped like any other.
    NULL identifiers get the smallest known one of their group, if there is one. Rows
    that repeat an identifier keep a row each. Other columns are ignored. An
    empty table gives an empty result.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle).alias("code")))
    codes = materialize(prints.groupBy("code").agg(F.min("id").alias("low")))
    links = connected_components(link_fingerprints(codes, max_bits), "a", "b")
    grouped = codes.join(links, F.col("code") == F.col("node"), "left").select(
        "code", "low", F.coalesce("component", "code").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    by_code = grouped.join(lowest, "component").select("code", "component_id")
    return prints.join(by_code, "code").select(F.col("id").alias(id_col), F.col("code").alias("fingerprint"), "component_id")
