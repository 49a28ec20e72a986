"""Byte-level BPE encoding and decoding with exact merges in linear time.

A vocabulary's tokens are found in a word by an Aho-Corasick automaton. The encoder
takes the longest token at each position and checks that it may follow the token
before it: two tokens are compatible if no merge across their seam would have come
earlier than the merges that built them. If they clash, it tries the next shorter
token, and if none fits it steps back. The result equals applying the merges in
order of rank. Decoding cuts the tokens' bytes out of one buffer by an offset table.

The model is a ``tokenizers`` JSON file of kind byte-level BPE. It is read once, where
the query is planned, and sent with the tasks, so workers need no copy of the file.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from vinoscope.session import ship_library

#: How the byte-level scheme cuts a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Encoded chunks and words that a worker remembers, each; then it starts afresh.
REMEMBERED = 300_000
#: Tokens decoded at once.
DECODED = 1 << 16


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, as letter to byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, model: dict):
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = {as_bytes(t): i for t, i in model["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        names = vocabulary | {t.encode(): i for t, i in self.special.items()}
        self.token = [b""] * (max(names.values()) + 1)
        for t, i in names.items():
            self.token[i] = t
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in self.token])]).astype(np.int64)
        self.buffer = np.frombuffer(b"".join(self.token), np.uint8)

        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.made_at: dict[int, int] = {}
        for rank, (a, b) in enumerate(model["model"]["merges"]):
            left, right = as_bytes(a), as_bytes(b)
            pair, merged = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.rank[pair] = rank
            if merged not in self.halves:
                self.halves[merged], self.made_at[merged] = pair, rank
        self.vocabulary = {t.decode("latin-1"): i for t, i in vocabulary.items() if len(t) == 1 or i in self.halves}
        self.automaton = ahocorasick.Automaton()
        for t, i in self.vocabulary.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()
        # For each path in the automaton, the longest token that it starts with; for each token, the next shorter one.
        self.longest: dict[str, int] = {}
        self.shorter = [-1] * len(self.token)
        for t in sorted(self.vocabulary):
            for size in range(1, len(t) + 1):
                if t[:size] not in self.longest:
                    self.longest[t[:size]] = self.vocabulary.get(t[:size], self.longest.get(t[:size - 1], -1))
            self.shorter[self.vocabulary[t]] = self.longest.get(t[:-1], -1)
        self.size = [len(t) for t in self.token]
        self.longest_size = max(map(len, self.vocabulary))

        self.compatible = lru_cache(1 << 18)(self._compatible)
        self.cut_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.cut_chunks = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
        self.cut_words = regex.compile(WORDS)
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    @classmethod
    def loaded(cls, packed: bytes) -> ByteBpe:
        """The coder of a packed model; a worker keeps the last one, with the words it remembers, for its next task."""
        key, coder = cls.__dict__.get("_last", (None, None))
        if key != packed:
            coder = cls(json.loads(zlib.decompress(packed)))
            cls._last = (packed, coder)
        return coder

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves this seam alone.

        Takes the two tokens apart at the seam, undoing the later merge first. A pair
        met on the way would have merged if its rank is below that of the merge
        undone last.
        """
        undone = len(self.rank)
        while True:
            if self.rank.get((left, right), undone) < undone:
                return False
            made_left, made_right = self.made_at.get(left, -1), self.made_at.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            # Of equal ranks, the left one merged first, so the right one is undone first.
            if made_left > made_right:
                undone, left = made_left, self.halves[left][1]
            else:
                undone, right = made_right + 1, self.halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given as one character per byte."""
        found = [token for _, token in self.automaton.iter_long(word)]
        for clash, fits in enumerate(map(self.compatible, found, found[1:]), 1):
            if not fits:
                break
        else:
            return found

        # Go on from the first clash, with the next shorter token there.
        path, longest, shorter, size = self.automaton.longest_prefix, self.longest, self.shorter, self.size
        ids, token, dead = found[:clash], shorter[found[clash]], set()
        at = sum(size[i] for i in ids)
        while True:
            while token >= 0:
                end = at + size[token]
                if end not in dead and (not ids or self.compatible(ids[-1], token)):
                    break
                token = shorter[token]
            if token < 0:  # no token fits here: no encoding has a cut at this place
                dead.add(at)
                token = ids.pop()
                at -= size[token]
                token = shorter[token]
                continue
            ids.append(token)
            if end == len(word):
                return ids
            at, rest = end, word[end:end + self.longest_size]
            token = longest[rest[:path(rest)]]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        parts, start = [], 0
        for found in self.cut_special.finditer(text):
            parts += [self.encode_plain(text[start:found.start()]), self.special[found[0]].to_bytes(4, "little")]
            start = found.end()
        return b"".join([*parts, self.encode_plain(text[start:] if start else text)])

    def encode_plain(self, text: str) -> bytes:
        """As :meth:`encode`, but names of special tokens are plain text."""
        known = self.chunks
        if len(known) > REMEMBERED:
            known.clear()
        out = []
        for chunk in self.cut_chunks.findall(text):
            ids = known.get(chunk)
            if ids is None:
                ids = known[chunk] = b"".join(map(self._encode_cached, self.cut_words.findall(chunk)))
            out.append(ids)
        return b"".join(out)

    def _encode_cached(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            encoded = self.encode_word(word.encode().decode("latin-1"))
            ids = self.words[word] = struct.pack(f"<{len(encoded)}I", *encoded)
        return ids

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become replacement characters."""
        ids, parts = np.frombuffer(packed, "<u4"), []
        for i in range(0, len(ids), DECODED):
            part = ids[i:i + DECODED]
            start, size = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            ends = np.cumsum(size)
            parts.append(self.buffer[np.arange(ends[-1]) + np.repeat(start - ends + size, size)].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


def _packed_model(path: str) -> bytes:
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    if model["model"]["type"] != "BPE" or (model.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or model.get("normalizer"):
        raise ValueError(f"{path} is not a byte-level BPE model without normaliser")
    kept = {"model": {k: model["model"][k] for k in ("vocab", "merges")}, "added_tokens": model["added_tokens"]}
    return zlib.compress(json.dumps(kept).encode())


def encode_text(text: Column, model_path: str, also_decode: bool = False) -> Column:
    """Encode a text column: a struct with ``token_ids`` and, if asked for, ``decoded``.

    ``token_ids`` is binary, little-endian unsigned 32-bit integers, as training
    loaders map them. ``decoded`` is the text made from the ids again, for checks of the
    round trip. Strings of special tokens in a text become those tokens. NULL
    counts as empty; empty texts give no tokens.
    """
    packed = _packed_model(model_path)
    ship_library()
    fields = [("token_ids", pa.binary())] + [("decoded", pa.string())] * also_decode

    @F.arrow_udf("token_ids binary" + ", decoded string" * also_decode)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe.loaded(packed)
        for texts in batches:
            ids = [bpe.encode(t.as_py() or "") for t in texts]
            columns = [pa.array(ids, pa.binary())]
            if also_decode:
                columns.append(pa.array(map(bpe.decode, ids), pa.string()))
            yield pa.StructArray.from_arrays(columns, [name for name, _ in fields])

    return encoded(text)


def decode_tokens(token_ids: Column, model_path: str) -> Column:
    """The text of packed token ids, as :func:`encode_text` makes them; NULL stays NULL."""
    packed = _packed_model(model_path)
    ship_library()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe.loaded(packed)
        for ids in batches:
            yield pa.array([None if i.as_py() is None else bpe.decode(i.as_py()) for i in ids], pa.string())

    return decoded(token_ids)
