"""Runs of words that repeat with a period, such as a generator stuck in a loop.

A run is a stretch of words in which words one period apart are equal and that cannot be extended. Its
start and the place one period later begin equal stretches of words with different words to their left: a
maximal pair, whose distance is the period. So runs are found among maximal pairs whose distance is small
against the length that they share, and none needs to be extended.

Places are sorted by the words that follow them, by doubling the number of words compared; places that
are alone with their words drop out at once. Over the others, the intervals that share a number of words form
a tree. It is built from the longest shared stretches up, each interval keeping its places in text order with the class of
the word to their left. Where two intervals merge, the places next to each other are compared:
a run's start and the place one period later are neighbours there, as a place between them would give a shorter period.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vinoscope.session import ship_library

#: Words that are sorted at once; a longer text is sorted alone.
AT_ONCE = 1 << 19

RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _refined(group: np.ndarray, places: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups of places by what follows them.

    ``group`` gives each place the number of places sorted before its group, so groups stay in order. Returns
    the new groups, and the places that still share theirs.
    """
    order = np.argsort(group[places] * (int(follows.max()) + 2) + follows)
    places, follows, old = places[order], follows[order], group[places[order]]
    new_old = np.concatenate([[True], old[1:] != old[:-1]])
    starts = np.flatnonzero(new_old | np.concatenate([[True], follows[1:] != follows[:-1]]))
    size = np.diff(np.append(starts, len(places)))
    first = np.flatnonzero(new_old)
    base = first[np.searchsorted(first, starts, "right") - 1]
    group = group.copy()  # the levels before are still needed
    group[places] = np.repeat(old[starts] + starts - base, size)
    return group, places[np.repeat(size > 1, size)]


def _repeats(words: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that share ``least`` words with another of their text, sorted by what follows, and the words shared with the one before."""
    n = len(words)
    group, shared = np.zeros(n, np.int64), np.arange(n)
    group, shared = _refined(group, shared, text.astype(np.int64) * (int(words.max()) + 1) + words)
    levels, kept, size = [group.astype(np.int32)], shared if least == 1 else None, 1
    while len(shared):
        after = np.minimum(shared + size, n - 1)
        inside = (shared + size < n) & (text[after] == text[shared])
        group, shared = _refined(group, shared, np.where(inside, group[after], -1))
        levels.append(group.astype(np.int32))
        size *= 2
        if kept is None and size * 2 > least:
            kept = shared
    if kept is None or not len(kept):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    order = kept[np.argsort(group[kept])]
    i, j, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(order), np.int64)
    same = text[i] == text[j]
    for level in range(len(levels) - 1, -1, -1):
        inside = same & (i < n) & (j < n)
        equal = np.zeros(len(i), bool)
        equal[inside] = levels[level][i[inside]] == levels[level][j[inside]]
        step = equal.astype(np.int64) << level
        i, j = i + step, j + step
        common[1:] += step
    return order, common


def _merged(a: list[int], b: list[int], shared: int, left: np.ndarray, times: int, found: dict) -> list[int]:
    """Join the places of two intervals in text order, noting runs among new neighbours."""
    if len(a) < len(b):
        a, b = b, a
    furthest = shared // (times - 1)
    places = [bisect_left(a, x) for x in b]
    for x, at in zip(b, places):
        for y in a[max(0, at - 1):at + 1]:
            start, period = min(x, y), abs(x - y)
            if period <= furthest and left[x] != left[y]:
                run = start, period + shared
                found[run] = min(period, found.get(run, period))
    for x, at in zip(reversed(b), reversed(places)):  # from the back, so that places stay right
        a.insert(at, x)
    return a


def runs_of(words: np.ndarray, text: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period), in order, in texts laid end to end.

    ``words`` numbers the words, ``text`` the text that each stands in. A run has at least ``least`` words and
    ``times`` periods, two or more.
    """
    if not len(words):
        return []
    least_shared = max(1, -(-least * (times - 1) // times))  # of a run's start and the place one period later
    order, common = _repeats(words, text, least_shared)
    left = np.where(np.concatenate([[True], text[1:] != text[:-1]]), -1, np.concatenate([[-1], words[:-1]]))
    found: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, list[int]]] = []  # words shared with the interval before, places

    def close(down_to: int) -> None:
        while len(open_intervals) > 1 and open_intervals[-1][0] > down_to:
            shared, places = open_intervals.pop()
            before, others = open_intervals[-1]
            open_intervals[-1] = before, _merged(others, places, shared, left, times, found)

    for place, shared in zip(order.tolist(), common.tolist()):
        shared = shared if shared >= least_shared else 0
        close(shared)
        if not shared:
            open_intervals.clear()
        open_intervals.append((shared, [place]))
    close(0)
    return sorted((start, length, period) for (start, length), period in found.items() if length >= least)


def _slices(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    part, size = [], 0
    for words in texts:
        if part and size + len(words) > AT_ONCE:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words)
    if part:
        yield part


def _collapse(texts: list[list[bytes]], least: int, times: int) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each text and its words without their repeats."""
    flat = [w for words in texts for w in words]
    sizes = np.array([len(words) for words in texts])
    text, starts = np.repeat(np.arange(len(texts)), sizes), np.concatenate([[0], np.cumsum(sizes)])
    runs = runs_of(pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy(), text, least, times)
    covered = np.zeros(len(flat) + 1, np.int64)
    of_text: dict[int, list[dict]] = {}
    for start, length, period in runs:
        covered[start + period] += 1
        covered[start + length] -= 1
        at = int(text[start])
        of_text.setdefault(at, []).append({"start": start - int(starts[at]), "length": length, "period": period})
    kept = np.cumsum(covered) == 0
    for at, words in enumerate(texts):
        found = of_text.get(at, [])
        found.sort(key=lambda r: (r["start"], r["period"]))
        yield found, b" ".join(compress(words, kept[starts[at]:starts[at + 1]]) if found else words)


def periodic_runs(text: Column, least_words: int = 24, least_periods: int = 3) -> Column:
    """Runs of a text that repeat with a period, and the text with each run cut to its first period.

    Words stand between ASCII white space and are numbered from 0. A struct of ``runs``, each with its ``start``, ``length`` and
    smallest ``period`` in words, by start, then period; and ``collapsed``, the other words joined by single
    spaces. A word goes if any run holds it after the run's first period. Runs have at
    least ``least_words`` words and ``least_periods`` periods. NULL counts as empty: no runs, an empty text.
    """
    if least_periods < 2:
        raise ValueError("a run repeats its period at least twice")
    ship_library()

    @F.arrow_udf(RESULT)
    def collapsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for texts in batches:
            split = ((t.as_py() or "").encode().split() for t in texts)
            found = [x for part in _slices(split) for x in _collapse(part, least_words, least_periods)]
            yield pa.StructArray.from_arrays([pa.array([r for r, _ in found], result), pa.array([w for _, w in found], pa.binary()).cast(pa.string())],
                                             ["runs", "collapsed"])

    return collapsed(text)
