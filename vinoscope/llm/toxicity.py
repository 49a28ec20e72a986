"""Toxicity by compression distance: which dictionary shortens a text more?

Two zstandard dictionaries are built from labelled texts, one from toxic and one from
ordinary text. Both end in the same common words; before them stand the words and stems
that one class uses many times as often as the other. Every window of a text is compressed
with both. The bytes that the toxic dictionary saves over the ordinary one are the
window's evidence. A text's evidence is their sum over the root of the number of
windows, so that chance savings do not add up in long texts, and a logistic curve,
fitted on labelled texts that the dictionaries have not seen, turns it into a score.

Words are spelled as eight bytes of a hash before compression. A word that a
dictionary knows so saves the same bytes whatever its length, and unknown words
cost both sides the same. A word that is not known itself is spelled as its known stem, so
new forms of a word count too. Scripts that put no spaces between words are cut into
overlapping pieces of a few characters, which stand for words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vinoscope.session import materialize, ship_library

#: Labelled texts used at most, of each class, chosen by a hash of their identifier. One in four calibrates.
TOXIC_SAMPLE, ORDINARY_SAMPLE, CALIBRATES = 1_500, 6_000, 4
#: Words and stems of one class, and common words, in a dictionary.
CLASS_WORDS, COMMON_WORDS = 2_048, 1_024
#: How many times as often one class must use a stem, and the least G statistic of the difference: for the shortest stems.
TIMES, LEAST_G = 8.0, 40.0
#: The same for longer stems and whole words. They have fewer counts, but there are many more of them to be typical by chance.
LONGER_TIMES, LONGER_LEAST_G = 32.0, 20.0
#: Least G statistic for each text of the smaller class: copies of a text are no new proof, and a larger sample has more of them.
G_PER_TEXT = 0.1
#: Letters of the shortest and the longest stem; words of a window; bytes of a spelled word.
STEM, LONGEST_STEM, WINDOW, SPELLED = 4, 12, 64, 8
#: Ends a whole word, to tell it from a stem.
END = " "
#: Texts of one class that must hold a word before its own counts overrule its stem.
OWN_COUNTS = 5
#: Runs of Chinese and Japanese, and of Thai, Lao, Burmese and Khmer, and the characters of a piece of each.
UNSPACED = re.compile("([\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+)|([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]+)")
PIECES = {1: 2, 2: 4}
#: Ends every window: zstandard stores a block as it is if little is saved, and this saves enough to prevent that.
RUN = bytes(64)
#: Removed from both ends of a word.
PUNCTUATION = ".,;:!?\"'()|*-"
REMEMBERED = 300_000


def _words(token: str) -> list[str]:
    """The words of a token, a run of characters without a space."""
    words, at = [], 0
    for run in UNSPACED.finditer(token) if not token.isascii() else ():
        size = PIECES[run.lastindex]
        words += [token[at:run.start()], *(run[0][i:i + size] for i in range(max(1, len(run[0]) - size + 1)))]
        at = run.end()
    return [w for w in (w.strip(PUNCTUATION) for w in [*words, token[at:]]) if w]


def _stems(word: str) -> list[str]:
    """The stems of a word, the shortest first."""
    return [word[:n] for n in range(STEM, min(len(word), LONGEST_STEM) + 1)]


class _Spelling(dict):
    """Tokens as fixed-length codes of their words, remembered up to a bound."""

    def __init__(self, known: frozenset[str]):
        super().__init__()
        self.known = known

    def __missing__(self, token: str) -> bytes:
        code = b"".join(xxhash.xxh64_digest(self.entry(w)) for w in _words(token))
        if len(code) <= 4 * SPELLED:
            if len(self) > REMEMBERED:
                self.clear()
            self[token] = code
        return code

    def entry(self, word: str) -> str:
        """The dictionary entry for a word: itself if it is known, or else its shortest known stem, if any."""
        whole = word + END
        return whole if whole in self.known else next((s for s in _stems(word) if s in self.known), whole)


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries of the same length, the words and stems in them, and the logistic curve over the bytes saved."""

    toxic: bytes
    ordinary: bytes
    known: frozenset[str]
    slope: float = 0.0
    middle: float = 0.0

    def savings(self, texts: Iterator[str | None]) -> Iterator[float]:
        """For each text, the bytes that the toxic dictionary saves in its windows, over the root of their number."""
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=17, search_log=4, min_match=5, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        toxic, ordinary = (zstandard.ZstdCompressor(
            compression_params=settings,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for d in (self.toxic, self.ordinary))
        spelling, step = _Spelling(self.known), WINDOW * SPELLED
        for text in texts:
            spelled = b"".join(map(spelling.__getitem__, (text or "").lower().split()))
            windows = (spelled[i:i + step] + RUN for i in range(0, len(spelled), step))
            saved = sum(max(0, len(ordinary(w)) - len(toxic(w))) for w in windows)
            yield saved / max(1, len(spelled) / step) ** 0.5

    def score(self, saved: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic, from its savings."""
        return 1 / (1 + np.exp(-self.slope * (saved - self.middle)))


def _savings(text: Column, model: ToxicityModel) -> Column:
    ship_library()

    @F.arrow_udf("double")
    def saved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.savings(t.as_py() for t in texts), pa.float64())

    return saved(text)


def _g_statistic(a: Column, all_a: Column, b: Column, all_b: Column) -> Column:
    """Likelihood-ratio statistic of two rates."""
    rate = (a + b) / (all_a + all_b)
    cells = [(a, all_a * rate), (all_a - a, all_a * (1 - rate)), (b, all_b * rate), (all_b - b, all_b * (1 - rate))]
    return 2 * sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))


def _entries(text: Column) -> Column:
    """The distinct words of a text and their stems."""
    ship_library()

    @F.arrow_udf("array<string>")
    def entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            words = ({w for token in set(t.as_py().lower().split()) for w in _words(token)} for t in texts)
            yield pa.array([list({e for w in found for e in (w + END, *_stems(w))}) for found in words], pa.list_(pa.string()))

    return entries(text)


def _class_words(sample: DataFrame, n_toxic: int, n_ordinary: int) -> tuple[list[str], list[str], list[str]]:
    """Words and stems typical of toxic texts, of ordinary texts, and common words, each from rare to frequent."""
    counts = materialize(sample.select("toxic", F.explode(_entries(F.col("text"))).alias("entry")).groupBy("entry")
                         .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))

    def typical(of: str, against: str, n: int, m: int) -> list[str]:
        least_g = G_PER_TEXT * min(n, m)
        a, b, n, m = F.col(of), F.col(against), F.lit(float(n)), F.lit(float(m))
        short = F.length("entry") <= STEM
        marked = counts.filter((a / n > F.when(short, TIMES).otherwise(LONGER_TIMES) * (b + 0.5) / m)
                               & (_g_statistic(a, n, b, m) > F.greatest(F.when(short, LEAST_G).otherwise(LONGER_LEAST_G), F.lit(least_g))))
        # A stem is in at least as many texts as its words, so it comes before them and stands for them.
        best: dict[str, None] = {}
        for row in marked.orderBy(F.desc(of), F.length("entry"), "entry").limit(CLASS_WORDS * LONGEST_STEM).collect():
            if not any(s in best for s in _stems(row["entry"].removesuffix(END))):
                best[row["entry"]] = None
        return list(best)[:CLASS_WORDS][::-1]

    of_toxic, of_ordinary = typical("toxic", "ordinary", n_toxic, n_ordinary), typical("ordinary", "toxic", n_ordinary, n_toxic)
    marks = {e: ("toxic", "ordinary", n_toxic / n_ordinary) for e in of_toxic} | {
        e: ("ordinary", "toxic", n_ordinary / n_toxic) for e in of_ordinary}

    def is_common(row: Row) -> bool:
        """Whether a word is typical of neither class: what both dictionaries hold cannot tell them apart."""
        mark = next((marks[e] for e in (row["entry"], *_stems(row["entry"].removesuffix(END))) if e in marks), None)
        if mark is None:
            return True
        of, against, odds = mark
        return row["entry"] not in marks and row[against] >= OWN_COUNTS and row[of] <= TIMES * odds * row[against]

    frequent = (counts.filter(F.endswith("entry", F.lit(END))).orderBy(F.desc(F.col("toxic") + F.col("ordinary")), "entry")
                .limit(COMMON_WORDS + 2 * CLASS_WORDS))
    common = [r["entry"] for r in frequent.collect() if is_common(r)][:COMMON_WORDS]
    return of_toxic, of_ordinary, common[::-1]


def _dictionary(entries: list[str], common: list[str]) -> bytes:
    """Spelled entries, filled up in front so that all dictionaries have the same length."""
    filler = [f"\0{i}" for i in range(CLASS_WORDS + COMMON_WORDS - len(entries) - len(common))]
    return b"".join(map(xxhash.xxh64_digest, filler + entries + common))


def _logistic(saved: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve through the labels, held back a little where they separate cleanly."""
    design, weights = np.column_stack([saved, np.ones(len(saved))]), np.zeros(2)
    goal = np.where(toxic > 0, 1 - 1 / (toxic.sum() + 2), 1 / ((1 - toxic).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        bend = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        weights += np.clip(np.linalg.solve(bend, design.T @ (goal - p) - 1e-3 * weights), -5, 5)
    slope = max(weights[0], 1e-3)
    return float(slope), float(-weights[1] / slope)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel | None:
    """Train the dictionaries and the curve on a bounded sample of labelled documents.

    ``labels`` has ``<id_col>`` and a 0/1 ``<label_col>``; rows with a NULL in either are ignored. At most
    ``TOXIC_SAMPLE`` and ``ORDINARY_SAMPLE`` labels are used, so their identifiers can be
    broadcast to one scan of ``docs``. Returns None if a class has no labelled text.
    """
    known = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("toxic")).dropna()
    order = F.xxhash64("key")
    chosen = (known.filter("toxic = 1").orderBy(order, "key").limit(TOXIC_SAMPLE)
              .union(known.filter("toxic = 0").orderBy(order, "key").limit(ORDINARY_SAMPLE)))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = materialize(texts.join(F.broadcast(chosen), F.col("id") == F.col("key"))
                         .select("toxic", "text", (F.pmod(F.xxhash64("key", F.lit("fold")), F.lit(CALIBRATES)) == 0).alias("calibrates")))
    size = {(r["toxic"], r["calibrates"]): r["count"] for r in sample.groupBy("toxic", "calibrates").count().collect()}
    if not size.get((1, False)) or not size.get((0, False)):
        return None
    toxic, ordinary, common = _class_words(sample.filter("not calibrates"), size[1, False], size[0, False])
    model = ToxicityModel(_dictionary(toxic, common), _dictionary(ordinary, common), frozenset(toxic + ordinary + common))
    seen = sample.filter("calibrates").select("toxic", _savings(F.col("text"), model).alias("saved")).toPandas()
    slope, middle = _logistic(seen["saved"].to_numpy(float), seen["toxic"].to_numpy(float))
    return replace(model, slope=slope, middle=middle)


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Score of a text column, 0 to 1, higher where toxic is likelier; 0 without a model.

    NULL and blank texts save nothing and score lowest.
    """
    if model is None:
        return F.lit(0.0)
    return 1 / (1 + F.exp(-model.slope * (_savings(text, model) - model.middle)))
