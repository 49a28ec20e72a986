"""Language identification by words first, then by shorter and shorter pieces of unseen words.

Each word of a text is scored for every language by the logarithm of its share among that
language's words. A word that no language knows is scored by its character n-grams instead, with the
spaces around it: the longest size of which any n-gram is known counts, as the mean over the
known ones. The language with the highest mean over all words wins. Scripts without spaces between words work the same
way: a sentence is one unseen word and falls back to its n-grams.

Jauhiainen, Linden and Jauhiainen, "HeLI, a word-based backoff method for language identification", 2016.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinoscope.session import ship_library

#: Characters of the longest n-grams.
LONGEST = 5
#: Characters of text to learn from, over all languages. Each language gets an equal part.
SAMPLE = 12_000_000
#: Logarithm (base 10) for a word or n-gram that a language does not have, while another does.
UNSEEN = -7.0
#: Words whose scores a worker remembers.
REMEMBERED = 1 << 18
#: Characters after which a long text is cut at the next space, so that its words are not all held at once.
PART = 1 << 17

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _words(text: str) -> Iterator[list[str]]:
    """The words of a text in lower case, part by part."""
    start = 0
    while start < len(text):
        stop = text.find(" ", start + PART)
        part = text[start:stop] if stop >= 0 else text[start:]
        start += len(part)
        yield WORD.findall(part.lower())


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and for words (size 0) and n-grams of each size their logarithms by language, packed."""

    languages: tuple[str, ...]
    entries: bytes = b""
    logs: bytes = b""


class Scorer(dict):
    """Words with their scores by language, remembered up to a bound."""

    _last: tuple[LanguageModel, Scorer] | None = None

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.languages = model.languages
        entries = zlib.decompress(model.entries).decode().split("\n") if model.entries else []
        self.rows = {e: i for i, e in enumerate(entries)}
        self.logs = np.frombuffer(zlib.decompress(model.logs), np.float32).reshape(len(entries), -1) if entries else None

    @classmethod
    def loaded(cls, model: LanguageModel) -> Scorer:
        """The scorer of a model; a worker keeps the last one for its next task."""
        if cls._last is None or cls._last[0] != model:
            cls._last = model, cls(model)
        return cls._last[1]

    def __missing__(self, word: str) -> tuple[float, ...]:
        scores = self[word] = tuple(self._score(word).tolist())
        return scores

    def _score(self, word: str) -> np.ndarray:
        row = self.rows.get("0" + word)
        if row is not None:
            return self.logs[row]
        spaced = f" {word} "
        for size in range(min(LONGEST, len(spaced)), 0, -1):
            found = (self.rows.get(f"{size}{spaced[i:i + size]}", -1) for i in range(len(spaced) - size + 1))
            rows = np.fromiter(found, np.int64)
            rows = rows[rows >= 0]
            if len(rows):
                used, times = np.unique(rows, return_counts=True)
                return times @ self.logs[used] / len(rows)
        return np.full(len(self.languages), UNSEEN)

    def classify(self, text: str | None) -> tuple[str | None, float]:
        """The language of a text and its share of the likelihood of a word; (None, 0) without any letter."""
        total, n = np.zeros(len(self.languages)), 0
        for words in _words(text or "") if self.languages else ():
            if len(self) > REMEMBERED:
                self.clear()
            if words:
                total += np.array([self[w] for w in words]).sum(0)
                n += len(words)
        if not n:
            return None, 0.0
        mean = total / n
        best = int(mean.argmax())
        return self.languages[best], float(1 / (10 ** (mean - mean[best])).sum())


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each language has each word, from ``language`` and ``text``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for language, text in zip(batch["language"].to_pylist(), batch["text"].to_pylist()):
                for words in _words(text):
                    counts.setdefault(language, Counter()).update(words)
            for language, words in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(words)), pa.array(words, pa.string()),
                                                  pa.array(words.values(), pa.int64())], ["language", "word", "n"])

    ship_library()
    counted = texts.select("language", "text").mapInArrow(count, "language string, word string, n long")
    return counted.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _entries(words: DataFrame) -> DataFrame:
    """Words and their n-grams as entries of a model: the size, 0 for a whole word, and the characters."""
    spaced, last = F.concat(F.lit(" "), "word", F.lit(" ")), F.length("word") + 2
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.least(last, F.lit(LONGEST))), lambda size: F.transform(
        F.sequence(F.lit(1), last - size + 1), lambda i: F.concat(size.cast("string"), F.substring(spaced, i, size)))))
    every = F.explode(F.concat(F.array(F.concat(F.lit("0"), "word")), grams)).alias("entry")
    counts = (words.select("language", every, "n").filter("entry != '1 '").groupBy("language", "entry").agg(F.sum("n").alias("n"))
              .withColumn("size", F.substring("entry", 1, 1)))
    every_size = counts.groupBy("language", "size").agg(F.sum("n").alias("all"))
    return counts.join(F.broadcast(every_size), ["language", "size"]).select("language", "entry", F.log10(F.col("n") / F.col("all")).alias("log"))


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the languages that ``<lang_col>`` names from a sample of their texts.

    The sample is chosen by a hash of ``<id_col>`` and holds about ``SAMPLE`` characters, shared equally among
    the languages, and at least one text of each; this bounds the model, which every task reads. Texts
    are used whole. Rows with a NULL language or text are ignored. Without any other, the
    model knows no language.
    """
    order = F.pmod(F.xxhash64(F.col(id_col), F.length(text_col)), F.lit(1 << 30))
    labelled = docs.select(F.col(lang_col).cast("string").alias("language"), F.col(text_col).alias("text"), order.alias("order")).dropna()
    sizes = labelled.groupBy("language").agg(F.sum(F.length("text")).alias("size"), F.min("order").alias("first")).collect()
    if not sizes:
        return LanguageModel(())
    share = SAMPLE / len(sizes)
    limits = [(r["language"], int(max(r["first"], min(1.0, share / max(r["size"], 1)) * (1 << 30)))) for r in sizes]
    upto = docs.sparkSession.createDataFrame(limits, "language string, upto long")
    sample = labelled.join(F.broadcast(upto), "language").filter("order <= upto")

    languages = tuple(sorted(r["language"] for r in sizes))
    found = _entries(_word_counts(sample)).toArrow()
    entries = found["entry"].combine_chunks().dictionary_encode()
    logs = np.full((len(entries.dictionary), len(languages)), UNSEEN, np.float32)
    at = {name: i for i, name in enumerate(languages)}
    logs[entries.indices.to_numpy(), [at[x] for x in found["language"].to_pylist()]] = found["log"].to_numpy()
    return LanguageModel(languages, zlib.compress("\n".join(entries.dictionary.to_pylist()).encode()), zlib.compress(logs.tobytes()))


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of the ``language`` of a text and a ``score`` from 0 to 1, the higher the surer.

    NULL, empty texts and texts without any letter have a NULL language and score 0, as have
    all texts if the model knows no language. Of equally likely languages the first in code point order wins.
    """
    ship_library()

    @F.arrow_udf("language string, score double")
    def classified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer.loaded(model)
        for texts in batches:
            found = [scorer.classify(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                                             ["language", "score"])

    return classified(text)
