"""Remove passages that an earlier document already has, by super-k-mers.

Every run of ``window`` words is compared with those of all other documents. Each
window has a minimiser, the smallest hash among its short word groups. Neighbouring windows
mostly share it, so they travel to its bucket as one packed string instead of one
by one. Two steps keep the traffic small. First only minimisers travel, and those that
a single document has are dropped, since a shared window has a shared minimiser. Then the
texts are cut at the rest; a string that a task has seen in a smaller document is
decided on the spot, so a passage in a third of all documents sends one string per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinoscope.session import ship_library

#: Words of a group whose hash can be a minimiser.
GROUP = 3
#: Packed strings that a task remembers; then it starts afresh.
REMEMBERED = 200_000
MIX = (np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def minimisers(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same minimiser: its hash, the first window and their number."""
    if len(words) < window:
        return (np.empty(0, np.int64),) * 3
    group = min(GROUP, window)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)
    groups = np.zeros(len(words) - group + 1, np.uint64)
    for i in range(group):
        groups = (groups ^ hashes[i:i + len(groups)]) * MIX[i]
        groups ^= groups >> np.uint64(29)
    low, span, left = groups, 1, window - group + 1
    while span * 2 <= left:  # smallest of 2, 4, 8 ... neighbours, then of the whole window
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    if left > span:
        low = np.minimum(low[:len(low) - (left - span)], low[left - span:])
    first = np.r_[0, np.flatnonzero(low[1:] != low[:-1]) + 1]
    return low[first].view(np.int64), first, np.diff(np.r_[first, len(low)])


def _marks(text: Column, window: int) -> Column:
    @F.arrow_udf("array<struct<minimiser:long,start:int,windows:int>>")
    def marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [minimisers((t.as_py() or "").encode().split(), window) for t in texts]
            low, start, windows = (np.concatenate([f[i] for f in found] or [[]]) for i in range(3))
            items = pa.StructArray.from_arrays([pa.array(low, pa.int64()), pa.array(start.astype(np.int32)),
                                                pa.array(windows.astype(np.int32))], ["minimiser", "start", "windows"])
            yield pa.ListArray.from_arrays(np.r_[0, np.cumsum([len(f[0]) for f in found])].astype(np.int32), items)

    return marks(text)


def _cut(identifier: Column, text: Column, places: Column, window: int) -> Column:
    """The packed strings at the places; NULL instead of a string if a smaller document of this task has it."""
    @F.arrow_udf("array<struct<minimiser:long,start:int,windows:int,packed:binary>>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        seen: dict[bytes, int] = {}
        for ids, texts, lists in batches:
            out = []
            for key, text, marks in zip(ids.to_pylist(), texts, lists):
                words, strings = (text.as_py() or "").encode().split(), []
                for mark in marks.as_py():
                    packed = b" ".join(words[mark["start"]:mark["start"] + mark["windows"] + window - 1])
                    smallest = seen.get(packed)
                    if smallest is None or key <= smallest:
                        seen[packed] = key
                        mark["packed"] = packed
                    else:
                        mark["packed"] = None
                    strings.append(mark)
                out.append(strings)
                if len(seen) > REMEMBERED:
                    seen.clear()
            yield pa.array(out, pa.list_(pa.struct([("minimiser", pa.int64()), ("start", pa.int32()),
                                                    ("windows", pa.int32()), ("packed", pa.binary())])))

    return cut(identifier, text, places)


def _repeats(window: int):
    """Reads strings by minimiser and identifier and yields the word ranges that a smaller document has."""
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, seen = None, {}
        for batch in batches:
            ids, starts, ends = [], [], []
            for low, key, start, windows, packed in zip(*(batch[c].to_pylist() for c in
                                                          ("minimiser", "id", "start", "windows", "packed"))):
                if packed is None:
                    ids.append(key), starts.append(start), ends.append(start + windows + window - 1)
                    continue
                if low != bucket:
                    bucket, seen = low, {}
                words = packed.split()
                for i in range(windows):
                    # Identifiers ascend, so the first to bring a window is the smallest.
                    if seen.setdefault(b" ".join(words[i:i + window]), key) < key:
                        if ids and ids[-1] == key and starts[-1] <= start + i <= ends[-1]:
                            ends[-1] = start + i + window
                        else:
                            ids.append(key), starts.append(start + i), ends.append(start + i + window)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                                             ["id", "start", "end"])

    return repeats


def _without(text: Column, ranges: Column) -> Column:
    @F.arrow_udf("struct<n_words:long,n_removed:long,kept_text:string>")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            out = []
            for text, removed in zip(texts, lists):
                words = (text.as_py() or "").encode().split()
                kept, at = [], 0
                for start, end in sorted((r["start"], r["end"]) for r in removed.as_py() or ()):
                    kept += words[at:start]
                    at = max(at, end)
                kept += words[at:]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.StructArray.from_arrays([pa.array([o[i] for o in out], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "kept_text"])

    return without(text, ranges)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Remove every word in a run of ``window`` words that also stands in a document with a smaller identifier.

    Runs are compared in the texts as given, not in what is left of them. Returns one row per input
    row: ``<id_col>``, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by spaces.

    Words are split at spaces, tabs and line breaks and compared as they are. NULL texts have
    no words. Identifiers are integers; rows without one lose nothing and cost others nothing,
    and rows that repeat one must repeat its text. Other columns are ignored.
    An empty table gives an empty result.
    """
    ship_library()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.filter("id is not null")
    marks = known.select("id", F.explode(_marks(F.col("text"), window)).alias("mark")).select("id", "mark.*")
    bucket = Window.partitionBy("minimiser")
    shared = (marks.withColumn("low", F.min("id").over(bucket)).withColumn("high", F.max("id").over(bucket))
              .filter("low < high"))
    places = shared.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("minimiser", "start", "windows")).alias("places"))
    strings = (known.join(places, F.col("id") == F.col("of"))
               .select("id", F.explode(_cut(F.col("id"), F.col("text"), F.col("places"), window)).alias("string"))
               .select("id", "string.*"))
    repeats = (strings.repartition("minimiser").sortWithinPartitions("minimiser", "id", "start")
               .mapInArrow(_repeats(window), "id long, start int, end int"))
    ranges = repeats.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    joined = known.join(ranges, F.col("id") == F.col("of"), "left").select("id", "text", "ranges")
    rest = texts.filter("id is null").withColumn("ranges", F.lit(None).cast("array<struct<start:int,end:int>>"))
    return (joined.union(rest).select("id", _without(F.col("text"), F.col("ranges")).alias("left"))
            .select(F.col("id").alias(id_col), "left.*"))
