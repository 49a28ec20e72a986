"""Values found against a search of all substrings, one-to-one pseudonyms, and the separate table. All values are made up."""

from __future__ import annotations

import random
import re
import time

from vinoscope.llm import jobs
from vinoscope.llm.linked_values import Pseudonyms, find_values, luhn_sum

CARD = "4111 1111 1111 1111"
WHOLE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "phone": r"\+(\d{8,15}|\d \(\d{3}\) \d{3}-\d{4})",
    "ip": r"(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}",
    "card": r"\d{13,19}|\d{4}([ -]\d{4}){3}",
}


def kind_of(value):
    for kind, pattern in WHOLE.items():
        if re.fullmatch(pattern, value, re.ASCII):
            if kind == "ip" and max(map(int, value.split("."))) > 255 or kind == "card" and luhn_sum(re.sub(r"\D", "", value)) % 10:
                return None
            return kind
    return None


def every_substring(text):
    """The leftmost, then longest value at each place, by trying all substrings."""
    edge = lambda c: not (c.isascii() and c.isalnum())
    at, out = 0, []
    while at < len(text):
        ends = [e for e in range(len(text), at, -1) if (at == 0 or edge(text[at - 1])) and (e == len(text) or edge(text[e])) and kind_of(text[at:e])]
        if ends:
            out.append((at, ends[0], kind_of(text[at:ends[0]])))
        at = ends[0] if ends else at + 1
    return out


def test_values_equal_a_search_of_all_substrings():
    r = random.Random(1)
    pieces = ["a", "é", "bo", "@", "@", ".", "-", " ", "+", "com", "org", "1.2.3.4", "256", "0", "01", CARD, "4111-1111-1111-1111", "1234",
              "4111111111111111", "+1 (743) 555-3824", "+33123456789", "x@y.org", "_"]
    texts = ["".join(r.choices(pieces, k=r.randint(1, 9))) for _ in range(4000)]
    for text in [*texts, "", "a@b.com-x@y.org", f"1234 {CARD}", f"{CARD}@x.org"]:
        assert list(find_values(text)) == every_substring(text), text


def test_long_texts_take_linear_time():
    start = time.monotonic()
    for text in ["a." * 500_000, "@" + "a." * 500_000, "a@" * 300_000, "1234 " * 200_000, "1." * 500_000, "x@" + "a-" * 500_000, "." * 500_000 + "@"]:
        list(find_values(text))
    assert time.monotonic() - start < 20


def test_pseudonyms_are_one_to_one_and_never_the_value():
    one, other = Pseudonyms("k"), Pseudonyms("l")
    assert sorted(one.moved(i, 10, 30, "x") for i in range(300)) == list(range(300))
    assert all(one.moved(i, 10, 30, "x") != i for i in range(300))
    for value in [CARD, "4111111111111111", "+1 (743) 555-3824", "+00000000", "0.0.0.0", "ann@example.com"]:
        new = one.of(value, kind_of(value))
        assert kind_of(new) == kind_of(value) and new != value and new != other.of(value, kind_of(value))
        if kind_of(value) in ("card", "phone"):
            assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", value)


def test_documents_and_values_are_kept_apart(spark, tmp_path):
    texts = [f"pay {CARD} or {CARD}, é +1 (743) 555-3824", f"{CARD} ann@example.com", "", None, "nothing"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, found string, id string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.pseudonymised_documents_job(spark, str(tmp_path), "k", f"{tmp_path}/values").collect()}
    values = {r.value: (r.kind, r.pseudonym) for r in spark.read.parquet(f"{tmp_path}/values").collect()}
    assert {v: k for v, (k, _) in values.items()} == {CARD: "card", "+1 (743) 555-3824": "phone", "ann@example.com": "email"}
    assert got[0].kinds == ["card", "card", "phone"] and got[1].pseudonyms == [values[CARD][1], values["ann@example.com"][1]]
    for i, text in enumerate(texts[:2]):
        for value, (_, pseudonym) in values.items():
            text = text.replace(value, pseudonym)
        assert got[i].text == text
    assert [(got[i].text, got[i].kinds, got[i].pseudonyms) for i in (2, 3, 4)] == [(t, [], []) for t in texts[2:]]
    empty = spark.createDataFrame([], "doc_id long, text string")
    empty.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert jobs.pseudonymised_documents_job(spark, f"{tmp_path}/none", "k", f"{tmp_path}/no-values").count() == 0
