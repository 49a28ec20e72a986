"""Alignment of two tokenizers against a plain statement of it."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vinoscope.llm import alignment, bpe

# Made-up texts: names of special tokens, the letter that stands for a space, control characters, emoji, long runs.
TEXTS = ["the red wine and the white wine", "", None, " twice  spaced \n\t line ", "<|endoftext|> and </s> <0x41>", "a▁b",
         "é 中文 \x00 🍷🍷", "wine", "wine", " " * 150_000 + "x", "ab" * 40_000, "   "]


@pytest.fixture(scope="module")
def models():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, models):
    """Each text's tokens, groups and links by walking over both token lists."""
    a, b = Tokenizer.from_file(models[0]), sentencepiece.SentencePieceProcessor(model_file=models[1])
    a.encode_special_tokens = True
    letters = bpe.byte_letters()
    out = []
    for text in texts:
        text = text or ""
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        as_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        as_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(as_a) != (" " + text).encode() or b"".join(as_b) != (" " + text).encode():
            out.append(([], [], [], []))
            continue

        def ends(tokens):
            at, found = 0, []
            for t in tokens:
                at += len(t)
                found.append(at)
            return found

        ends_a, ends_b = ends(as_a), ends(as_b)
        common, groups, links, i, j = set(ends_a) & set(ends_b), [], [], 0, 0
        for end in sorted(common):
            p, q = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, ids_a[i:p])) + "|" + ",".join(map(str, ids_b[j:q])))
            links.append((ids_a[p - 1], ids_b[q - 1]))
            i, j = p, q
        out.append((ids_a, ids_b, groups, links))
    counts = Counter(x for *_, links in out for x in links)
    most = {}
    for (_, b_id), n in counts.items():
        most[b_id] = max(n, most.get(b_id, 0))
    return [(len(ids_a), len(ids_b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             ";".join(groups)) for ids_a, ids_b, groups, links in out]


def test_groups_links_and_counts(spark, models, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 60)  # several blocks, so that counts come from all of them
    rows = list(enumerate(TEXTS)) + [(None, "wine"), (3, "wine")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, block int, pairs string").repartition(3)
    found = alignment.count_links(alignment.align_tokens(docs, *models), alignment.size_of(models[1])).collect()
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    order = lambda rows: sorted(rows, key=str)
    assert order(tuple(r[c] for c in columns) for r in found) == order(
        (i, *row) for (i, _), row in zip(rows, plain([t for _, t in rows], models)))


def test_no_texts(spark, models):
    none = spark.createDataFrame([], "doc_id string, text string")
    aligned = alignment.count_links(alignment.align_tokens(none, *models), 10)
    assert aligned.count() == 0 and aligned.schema["doc_id"].dataType.simpleString() == "string"


def test_blocks_hold_whole_texts_and_bounded_bytes():
    import pyarrow as pa
    sizes = [0, 5, 0, alignment.BLOCK, 3, alignment.BLOCK * 2, 1]
    blocks = list(alignment._blocks(pa.array(["x" * n for n in sizes])))
    assert [i for start, stop in blocks for i in range(start, stop)] == list(range(len(sizes)))
    assert all(stop - start == 1 or sum(sizes[start:stop]) <= alignment.BLOCK for start, stop in blocks)
