"""Periodic runs against a search of every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from vinoscope.llm import jobs, periodic


def plain_runs(words, least, times):
    """Every maximal stretch of each period; of equal stretches the one with the smallest."""
    best = {}
    for period in range(len(words) // times, 0, -1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(least, times * period):
                    best[start, length] = period
                start = None
    return sorted((s, n, p) for (s, n), p in best.items())


def looping(r, most_words):
    """Random words, part of which may repeat."""
    words = [r.randrange(r.choice([1, 2, 3, 10])) for _ in range(r.randint(0, most_words))]
    if len(words) > 10 and r.random() < 0.7:
        start = r.randrange(len(words))
        period, stop = r.randint(1, max(1, (len(words) - start) // 3)), r.randint(start, len(words))
        for i in range(start, stop):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_the_search_of_every_period():
    r = random.Random(7)
    for _ in range(600):
        texts = [looping(r, 90) for _ in range(r.randint(1, 4))]
        least, times = r.choice([24, 6, 2, 10]), r.choice([3, 2, 4])
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        found = periodic.runs_of(np.array(sum(texts, []), np.int32), text, least, times)
        expected, before = [], 0
        for words in texts:
            expected += [(s + before, n, p) for s, n, p in plain_runs(words, least, times)]
            before += len(words)
        assert sorted(found) == sorted(expected)


def test_report_of_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic, "AT_ONCE", 200)
    r = random.Random(3)
    texts = [" ".join(f"w{w}" for w in looping(r, 120)) for _ in range(80)]
    texts += [None, "", " \n ", "a b " * 30, "x " * 100_000, "x y\t" * 12 + "z " * 24]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "a", 0), (3, "a", 0)], "doc_id long, text string, runs int")
    found = jobs.periodic_runs_report(docs).orderBy("doc_id").collect()
    assert len(found) == len(texts) + 2
    by_id = {row.doc_id: row for row in found if row.doc_id != 3}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    several = 0
    for i, text in enumerate(texts):
        if i == 3:
            continue
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, len(words), 1)] if len(words) > 10_000 else sorted(plain_runs(words, 24, 3), key=lambda r: (r[0], r[2]))
        several += len(runs) > 1
        kept = [w for at, w in enumerate(words) if not any(s + p <= at < s + n for s, n, p in runs)]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        row = by_id[i]
        assert (row.n_runs, (row.start, row.length, row.period)) == (len(runs), best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert row.collapsed_sha256 == sha(" ".join(kept))
    assert several


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert jobs.periodic_runs_report(none).count() == 0
    assert none.select(periodic.periodic_runs(F.col("text"))).count() == 0
