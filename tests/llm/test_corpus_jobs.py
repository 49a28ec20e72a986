"""Corpus jobs against brute force: what they return for small made-up tables, digests included."""

from __future__ import annotations

import hashlib
import random
import re
import zipfile

import numpy as np
import xxhash

from vinoscope.llm import archives, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(links):
    """For each identifier the smallest one that links lead to, from all pairs."""
    smallest = {i: i for i in links}
    for _ in links:
        smallest = {i: min([smallest[i], *(smallest[j] for j in links[i])]) for i in links}
    return smallest


def test_near_texts_equal_all_pairs(spark, tmp_path):
    r = random.Random(3)
    texts = {}
    for i in range(12):
        words = [r.choice(["Wine", "red", "É", "oak", "barrel"]) + str(r.randrange(40)) for _ in range(400)]
        texts[10 * i] = " ".join(words)
        for copy in range(1, 4):  # copies with one more word changed each
            words[r.randrange(400)] = "changed"
            texts[10 * i + copy] = "\t".join(words).upper() if copy == 2 else " ".join(words)
    texts |= {200: "one", 201: "ONE", 202: "one two", 203: "", 204: None, 205: " \n", 206: "a b c a b c a b c"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {x.doc_id: x for x in jobs.near_texts_job(spark, str(tmp_path)).collect()}
    codes = {i: fingerprint(t) for i, t in texts.items()}
    groups = smallest_reachable({i: [j for j in codes if (codes[i] ^ codes[j]).bit_count() <= 2] for i in codes})
    assert {i: (x.fingerprint, x.component_id) for i, x in got.items()} == {i: (f"{codes[i]:016x}", groups[i]) for i in codes}
    assert any(groups[i] != i for i in groups if 0 < i < 120)


def test_vectors_link_from_the_threshold_on(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = {}
    for i, cosine in enumerate([0.6, 0.9, 0.925, 0.94, 0.95, 0.99] * 8):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        vectors[2 * i], vectors[2 * i + 1] = 3 * a, cosine * a + (1 - cosine ** 2) ** 0.5 * b
    rows = [(i, v.tolist(), 1) for i, v in vectors.items()]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {x.vec_id: x for x in jobs.near_vectors_job(spark, str(tmp_path)).collect()}
    unit = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    links = {i: [j for j in unit if j != i and unit[i] @ unit[j] >= 0.93] for i in unit}
    groups = smallest_reachable(links)
    assert {i: (x.n_links, x.component_id, x.kept) for i, x in got.items()} == {i: (len(links[i]), groups[i], groups[i] == i) for i in unit}
    assert sum(map(len, links.values())) == 48


def test_repeated_passages_digest(spark, tmp_path):
    shared = " ".join(f"s{i}" for i in range(20))
    rows = [(5, f"a {shared} b"), (3, f"c\n{shared}"), (9, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {x.doc_id: tuple(x)[1:] for x in jobs.repeated_passages_job(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {5: (22, 20, digest("a b")), 3: (21, 0, digest(f"c {shared}")), 9: (0, 0, digest(""))}


def test_large_archive_directory(spark, tmp_path, monkeypatch):
    # From this size on, packages get the 64-bit directory that archives of several gigabytes have.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    records = [archives.warc_record(i, f"u{i}", f"page {i}".encode() * i, "d", None, "1970-01-01T00:00:00Z") for i in range(5)]
    uri = f"file://{tmp_path}/large.zip"
    assert archives.write_package(uri, iter(records)) == 5
    assert b"PK\x06\x06" in (tmp_path / "large.zip").read_bytes()
    got = archives.read_archives(spark.createDataFrame([(uri,)], "package string")).collect()
    assert {x.page_id: bytes(x.payload) for x in got} == {i: f"page {i}".encode() * i for i in range(5)}
