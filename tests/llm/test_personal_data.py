"""Identifiers by pattern against Python's ``re``, and by context; all of them are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from coinframe.llm.personal_data import KINDS, listed, personal_spans, redact

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c.isascii() and c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def base_spans(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in BASE.items() for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["a@b.co", "x.y@mail-1.example.org", "@", ".", "1.2.3.4", "300.1.1.1", "001.02.3.4.5.6.7.8", "4539 1488 0343 6467", "4539-1488-0343-6467", "4539148803436468",
             "+1 (555) 010-9999", "+44 20 7946 0958.", "+1", " ", " ", "é", "😀", "word", "\n", "12", "-", "%"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))) for i in range(300)]
    rows += [(None, "a@b.c"), (5, None), (6, ""), (7, "a" * 100_000), (8, "1" * 50_000), (8, "1" * 50_000), (9, "a.b " * 20_000 + "me@x.io")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, tag int")
    got = [(r.doc_id, r.base) for r in personal_spans(docs).select("doc_id", listed("base").alias("base")).collect()]
    assert sorted(got, key=repr) == sorted(((i, base_spans(t)) for i, t in rows), key=repr)
    assert list(KINDS) == list(BASE) and personal_spans(docs.limit(0)).count() == 0


def test_contexts_find_unseen_identifiers(spark):
    rows = [(i, f"Some words, then contact number: +1 (555) 010-{1000 + i} and the end of the text") for i in range(9)]
    rows += [(20, "Please use contact number: 0555-7788 today"), (21, "the end 12345 of the text"), (22, "in the year 12345 nothing")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_chars int")
    spans = {r.doc_id: r.spans for r in personal_spans(docs).select("doc_id", listed("spans").alias("spans")).collect()}
    assert spans[20] == "phone:27:36" and spans[21] == spans[22] == "" and spans[0] == "phone:33:50"
    clean = {r.doc_id: r for r in redact(docs).collect()}
    assert clean[20].text == "Please use contact number: <phone> today" and clean[20].n_chars == 40
    assert clean[0].text == "Some words, then contact number: <phone> and the end of the text" and clean[22].text == rows[-1][1]


def test_whole_runs_are_found_after_a_learned_context(spark):
    rows = [(i, f"Some words, then contact number: +1 (555) 010-{1000 + i} and the end of the text") for i in range(9)]
    unseen = ["555 123 4567", "(0555) 123 456", "0555/7788-1", "jane[at]example.org", "77"]
    rows += [(20 + i, f"Please use contact number: {u}, or come along") for i, u in enumerate(unseen)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert {clean[20 + i] for i in range(len(unseen))} == {"Please use contact number: <phone>, or come along"}


def test_long_texts_full_of_numbers_take_linear_time(spark):
    """Two megabytes of numbers, and as much text with many identifiers."""
    many = "write to a.b@example.org or 10.1.2.3 now, 12 34 " * 40_000
    docs = spark.createDataFrame([(1, "12345 x " * 250_000), (2, many)], "doc_id long, text string")
    began = time.monotonic()
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[2] == many.replace("a.b@example.org", "<email>").replace("10.1.2.3", "<ip>") and clean[1] == "12345 x " * 250_000
    assert time.monotonic() - began < 120
