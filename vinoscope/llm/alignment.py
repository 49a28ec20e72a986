"""Alignment of two tokenizers over a corpus: where their tokens end together, and how often.

Two tokenizers cut the same text at different places. Byte offsets where a token of each ends cut
a text into groups, the smallest stretches that both spell with whole tokens, and link the two
tokens that end there. How often each pair is linked in the whole corpus tells which token of one
vocabulary stands for which of the other, as needed to carry embeddings from one model to another.

Everything between the tokenizers and the counts is Arrow: lists are flattened beside the index of
their text, token lengths become end offsets by sums that start anew with each text, and a hash join on
(text, end) finds the common ends. Texts are taken in blocks of bounded size. A block counts its own
pairs; Spark adds up these counts and sends each block the totals of its own pairs only, so a pair that is in
every text travels once a block, however frequent it is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinoscope.llm.bpe import WORDS, ByteBpe, byte_letters
from vinoscope.session import run_dir, ship_library

#: Bytes of text that are aligned at once; a longer text is a block of its own.
BLOCK = 4 << 20
#: A run of white space from this length on is too long for the fast encoder's pattern.
LONG_SPACE = 100_000

ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
           "block long, links binary, pairs array<struct<pair: long, n: long>>")


class Vocabulary:
    """Encoder of one tokenizer, with the bytes of each of its tokens."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = pa.array(tokens, pa.binary())
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.names = pa.array([str(i) for i in range(len(tokens))])

    def encode(self, texts: list[str]) -> list:
        raise NotImplementedError

    def tokens(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        return pa.array(self.encode(texts), pa.list_(pa.int32()))


class ByteTokens(Vocabulary):
    """A byte-level BPE vocabulary, given as its JSON file's contents; ``encode`` puts a space before each text."""

    def __init__(self, model: bytes):
        self.model = json.loads(model)
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in self.model["model"]["vocab"].items()
                 if all(c in letters for c in t)}
        special = {t["content"] for t in self.model["added_tokens"]}
        ranks = {t: i for t, i in ranks.items() if t.decode("latin-1") not in special}
        tokens = [b""] * (max(self.model["model"]["vocab"].values()) + 1)
        for t, i in ranks.items():
            tokens[i] = t
        super().__init__(tokens)
        self.fast = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.exact: ByteBpe | None = None

    def encode(self, texts: list[str]) -> list:
        return [self._encode(" " + t) for t in texts]

    def _encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_SPACE or not re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        self.exact = self.exact or ByteBpe(self.model)
        return np.frombuffer(self.exact.encode_plain(text), "<u4")


class PieceTokens(Vocabulary):
    """A sentencepiece vocabulary, given as its model file's contents; it puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = [(self.pieces.id_to_piece(i), self.pieces.is_byte(i)) for i in range(len(self.pieces))]
        super().__init__([bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in spelled])

    def encode(self, texts: list[str]) -> list:
        return self.pieces.encode(texts, num_threads=1)


def size_of(piece_model: str) -> int:
    """Number of tokens of a sentencepiece model file."""
    return len(sentencepiece.SentencePieceProcessor(model_file=piece_model))


def _spells(tokens: pa.ListArray, of: Vocabulary, texts: pa.Array) -> np.ndarray:
    """Whether the bytes of each text's tokens, joined, are the text's."""
    spelled = pa.ListArray.from_arrays(tokens.offsets, of.bytes.take(tokens.flatten()))
    return pc.equal(pc.binary_join(spelled, pa.scalar(b"", pa.binary())), texts).to_numpy(zero_copy_only=False)


def _ends(tokens: pa.ListArray, of: Vocabulary, side: str) -> pa.Table:
    """One row per token: its text, the byte offset in the text where it ends, and its place among all tokens."""
    ids, text = tokens.flatten(), pc.list_parent_indices(tokens)
    upto = np.concatenate([[0], np.cumsum(of.length[ids.to_numpy()])])
    before = upto[tokens.offsets.to_numpy()]
    end = pc.subtract(pa.array(upto[1:]), pa.array(before).take(text))
    return pa.table({"text": text, "end": end, side: pa.array(np.arange(len(ids), dtype=np.int32))})


def _joined(tokens: pa.ListArray, of: Vocabulary, last: np.ndarray) -> pa.Array:
    """For each group, given by its last token, the ids of its tokens joined by commas."""
    offsets = pa.array(np.concatenate([[0], last + 1]).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, of.names.take(tokens.flatten())), ",")


def align_block(texts: list[str], a: Vocabulary, b: Vocabulary) -> dict[str, pa.Array]:
    """Align the tokens of some texts; see :func:`align_tokens` for the columns."""
    plain = pa.array([b" " + t.encode() for t in texts], pa.binary())
    tokens_a, tokens_b = a.tokens(texts), b.tokens(texts)
    good = _spells(tokens_a, a, plain) & _spells(tokens_b, b, plain) & np.array([t != "" for t in texts], bool)
    rows = pa.array(np.flatnonzero(good))
    tokens_a, tokens_b = tokens_a.take(rows), tokens_b.take(rows)

    common = _ends(tokens_a, a, "a").join(_ends(tokens_b, b, "b"), ["text", "end"], join_type="inner", use_threads=False)
    partner = np.full(len(tokens_a.flatten()), -1, np.int32)  # tokens are never empty, so at most one ends with each
    partner[common["a"].to_numpy()] = common["b"].to_numpy()
    last_a = np.flatnonzero(partner >= 0)
    last_b = partner[last_a]

    linked = pa.array(tokens_a.flatten().to_numpy()[last_a].astype(np.int64) * len(b.length)
                      + tokens_b.flatten().to_numpy()[last_b])
    pairs = pa.table({"pair": linked}).group_by("pair", use_threads=False).aggregate([("pair", "count")]).combine_chunks()
    known = pairs["pair"].combine_chunks()
    links = pc.index_in(linked, value_set=known)

    def spread(values: np.ndarray) -> np.ndarray:
        """Values of the good texts, with 0 for all others."""
        out = np.zeros(len(texts), np.int64)
        out[good] = values
        return out

    sizes = spread(np.diff(np.searchsorted(last_a, tokens_a.offsets.to_numpy())))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    groups = pc.binary_join_element_wise(_joined(tokens_a, a, last_a), _joined(tokens_b, b, last_b), "|")
    counted = pa.StructArray.from_arrays([known, pairs["pair_count"].combine_chunks()], ["pair", "n"])
    return {
        "n_a": pa.array(spread(pc.list_value_length(tokens_a).to_numpy())),
        "n_b": pa.array(spread(pc.list_value_length(tokens_b).to_numpy())),
        "n_groups": pa.array(sizes),
        "n_links": pa.array(sizes),
        "groups": pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), groups), ";"),
        "links": pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets * 4), links.buffers()[1]]),
        "pairs": pa.ListArray.from_arrays(pa.array([0] + [len(known)] * len(texts), pa.int32()), counted),
    }


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Slices of about ``BLOCK`` bytes each."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + BLOCK, "right")))
        yield start, stop
        start = stop


def align_tokens(docs: DataFrame, byte_model: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each text, with a space before it, into groups that both vocabularies spell with whole tokens.

    ``byte_model`` is a byte-level BPE file of the ``tokenizers`` library (a), ``piece_model`` a sentencepiece
    model (b); both are read here and sent with the tasks. Names of special tokens in a text are plain text. One row
    per row of ``docs``: ``<id_col>``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``;
    ``groups``, token ids as ``a1,a2|b1;a3|b2,b3``; and columns for :func:`count_links`. A text that is
    NULL or empty, or that a vocabulary does not spell byte by byte, has no tokens: counts of 0 and ``groups`` empty.
    """
    with open(byte_model, "rb") as f, open(piece_model, "rb") as g:
        models = f.read(), g.read()
    ship_library()
    names = [field.split()[0] for field in ALIGNED.split(", ")[:8]]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteTokens(models[0]), PieceTokens(models[1])
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop in _blocks(batch["text"]):
                part = batch.slice(start, stop - start)
                found = align_block([t or "" for t in part["text"].to_pylist()], a, b)
                found["block"] = pa.array(np.full(len(part), block))
                yield pa.RecordBatch.from_arrays([part["id"], *(found[n] for n in names)], [id_col, *names])
                block += 1

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(align, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, {ALIGNED}")


def count_links(aligned: DataFrame, n_b: int) -> DataFrame:
    """Add how often the links of each text occur in the whole corpus.

    ``aligned`` is the result of :func:`align_tokens`, whose long columns may have been replaced by digests; ``n_b`` is the
    size of the second vocabulary. ``n_best`` is the number of the text's links whose pair is the most
    frequent one of its second token (ties included), ``count_sum`` the sum of its links' counts. The rows
    are written once to the shared folder, as their counts need all of them.
    """
    path = run_dir(aligned.sparkSession, "aligned")
    aligned.write.option("compression", "zstd").parquet(path)
    aligned, counted = (aligned.sparkSession.read.parquet(path) for _ in range(2))
    pairs = counted.filter("size(pairs) > 0").select("block", F.posexplode("pairs").alias("at", "p")).select("block", "at", "p.*")
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    totals = totals.withColumn("token", F.col("pair") % n_b)
    most = totals.groupBy("token").agg(F.max("total").alias("most"))  # one row per token of the vocabulary at most
    totals = totals.join(F.broadcast(most), "token").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    own = pairs.join(totals, "pair").select("block", "at", "total", "best")

    kept = [c for c in aligned.columns if c not in ("block", "links", "pairs")]
    ship_library()

    def add(texts: pa.Table, own: pa.Table) -> pa.Table:
        total, best = np.zeros((2, len(own)), np.int64)
        at = own["at"].to_numpy()
        total[at], best[at] = own["total"].to_numpy(), own["best"].to_numpy()
        links = [np.frombuffer(x, "<i4") for x in texts["links"].to_pylist()]
        sums = [pa.array([int(of[x].sum()) for x in links], pa.int64()) for of in (best, total)]
        return pa.table([*(texts[c] for c in kept), *sums], [*kept, "n_best", "count_sum"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return (aligned.drop("pairs").groupBy("block").cogroup(own.groupBy("block"))
            .applyInArrow(add, f"{fields}, n_best long, count_sum long"))
