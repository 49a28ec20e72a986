"""Pseudonyms in texts, with the values they stand for kept in a table of their own.

E-mail addresses, phone numbers, network addresses and card numbers are found by strict formats. One
value always gets the same pseudonym under one key, two values never share one, and no value keeps its own.
The text can then be given away, while the table of values stays where access is restricted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinoscope.session import ship_library

NOT_AFTER, NOT_BEFORE = "(?<![A-Za-z0-9])", "(?![A-Za-z0-9])"
NUMBER = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Every run of characters that may stand before an at sign, and the domain if there is one. Runs are taken whole, so time is linear.
LOCAL = re.compile(rf"[A-Za-z0-9._%+-]++(?:@(?=([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{{2,}}{NOT_BEFORE})))?")
FIRST = re.compile(rf"{NOT_AFTER}[A-Za-z0-9._%+-]")
NUMERIC = re.compile(
    rf"{NOT_AFTER}(?:(?P<phone>\+(?:[0-9]{{8,15}}|[0-9] \([0-9]{{3}}\) [0-9]{{3}}-[0-9]{{4}}))|(?P<ip>{NUMBER}(?:\.{NUMBER}){{3}})"
    rf"|(?P<card>[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}})){NOT_BEFORE}")
ROUNDS = 10


def luhn_sum(digits: str) -> int:
    """The weighted digit sum that is a multiple of ten for a valid card number."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _next_email(text: str, at: int) -> tuple[int, int, str] | None:
    for run in LOCAL.finditer(text, at):
        if run[1]:
            first = FIRST.search(text, run.start(), run.end() - 1)
            if first:
                return first.start(), run.end(1), "email"
    return None


def _next_number(text: str, at: int) -> tuple[int, int, str] | None:
    while found := NUMERIC.search(text, at):
        if found.lastgroup != "card" or luhn_sum(_digits(found[0])) % 10 == 0:
            return found.start(), found.end(), found.lastgroup
        at = found.start() + 1
    return None


def find_values(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of each value, in order; of values that overlap the leftmost, then the longest."""
    at, searches = 0, [_next_number] + [_next_email] * ("@" in text)
    found = [search(text, 0) for search in searches]
    while any(found):
        value = min((f for f in found if f), key=lambda f: (f[0], -f[1]))
        yield value
        at = value[1]
        found = [search(text, at) if f and f[0] < at else f for search, f in zip(searches, found)]


class Pseudonyms:
    """Keyed one-to-one replacements of values by others of their kind."""

    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()

    def _hash(self, *parts: object) -> int:
        return int.from_bytes(hashlib.blake2b("|".join(map(str, parts)).encode(), key=self.key, digest_size=16).digest())

    def moved(self, value: int, low: int, high: int, kind: str) -> int:
        """Another number below ``low * high``, by a keyed Feistel network.

        Permute, add one, permute back: all numbers then lie on one circle, so none stays in its place.
        """
        size = [high, low]
        halves = list(divmod(value, low))
        for i in range(ROUNDS):
            halves[i % 2] = (halves[i % 2] + self._hash(kind, low, high, i, halves[1 - i % 2])) % size[i % 2]
        halves = list(divmod((halves[0] * low + halves[1] + 1) % (low * high), low))
        for i in reversed(range(ROUNDS)):
            halves[i % 2] = (halves[i % 2] - self._hash(kind, low, high, i, halves[1 - i % 2])) % size[i % 2]
        return halves[0] * low + halves[1]

    def _moved_digits(self, digits: str, kind: str) -> str:
        half = len(digits) // 2
        return str(self.moved(int(digits), 10 ** half, 10 ** (len(digits) - half), kind)).zfill(len(digits))

    def of(self, value: str, kind: str) -> str:
        if kind == "email":
            # 128 bits: two addresses do not meet in practice.
            return f"u{self._hash(kind, value):032x}@example.invalid"
        if kind == "ip":
            number = int.from_bytes(bytes(map(int, value.split("."))))
            return ".".join(map(str, self.moved(number, 1 << 16, 1 << 16, kind).to_bytes(4)))
        digits = _digits(value)
        if kind == "card":
            payload = self._moved_digits(digits[:-1], kind)
            new = payload + str(-luhn_sum(payload + "0") % 10)
        else:
            country = 1 if "(" in value else 0
            new = digits[:country] + self._moved_digits(digits[country:], kind)
        rest = iter(new)
        return re.sub("[0-9]", lambda _: next(rest), value)


def _replaced(text: Column, key: str) -> Column:
    ship_library()

    @F.arrow_udf("struct<text:string,kinds:array<string>,pseudonyms:array<string>,originals:array<string>>")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pseudonyms, strings = Pseudonyms(key), pa.list_(pa.string())
        fields = pa.struct([("text", pa.string()), ("kinds", strings), ("pseudonyms", strings), ("originals", strings)])
        for texts in batches:
            out = []
            for text in texts.to_pylist():
                pieces, kinds, new, old, at = [], [], [], [], 0
                for start, end, kind in find_values(text or ""):
                    kinds.append(kind), old.append(text[start:end]), new.append(pseudonyms.of(text[start:end], kind))
                    pieces += [text[at:start], new[-1]]
                    at = end
                out.append({"text": text and "".join([*pieces, text[at:]]), "kinds": kinds, "pseudonyms": new, "originals": old})
            yield pa.array(out, fields)

    return replaced(text)


def replace_values(docs: DataFrame, key: str, values_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal values in each text and write the values to a new table at ``values_path``.

    Returns one row per input row: ``<id_col>``, ``text``, ``kinds`` and ``pseudonyms``, both in text order with repeats
    and empty if nothing is found. The table at ``values_path`` has one row per distinct ``kind, value, pseudonym``. Texts
    are searched once for each of the two, so that no intermediate table mixes values with documents.

    NULL texts stay NULL. Other columns are ignored. An empty table gives an empty result and an empty table of values.
    """
    found = docs.select(F.col(id_col).alias("id"), _replaced(F.col(text_col), key).alias("found"))
    values = found.select(F.explode(F.arrays_zip("found.kinds", "found.originals", "found.pseudonyms")).alias("v"))
    values.select(F.col("v.kinds").alias("kind"), F.col("v.originals").alias("value"), F.col("v.pseudonyms").alias("pseudonym")).distinct(
        ).write.parquet(values_path)
    return found.select(F.col("id").alias(id_col), "found.text", "found.kinds", "found.pseudonyms")
