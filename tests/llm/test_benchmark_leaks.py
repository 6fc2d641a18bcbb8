"""Leaks of benchmark questions; all texts are made up for the tests."""

from __future__ import annotations

import random

from coinframe.llm.benchmark_leaks import find_leaks, without_leaks

QUESTION = "A train leaves the old station of Springfield at 60 kilometers and 12 minutes later Alice sees that 60 people are still waiting"
OTHER = "Why do cats purr so often"


def test_finds_questions_with_other_details(spark):
    changed = QUESTION.replace("60", "85").replace("Alice", "Robert").replace("12", "7")
    broken = QUESTION.replace("60 kilometers", "61 kilometers")  # two equal numbers became different
    rows = [(1, f"Intro words. {QUESTION} and more"), (2, changed), (3, broken), (4, f"so {OTHER.lower()} today"), (5, "a clean text without any question " * 9),
            (6, None), (7, ""), (8, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"), (1, f"Intro words. {QUESTION} and more"), (None, changed), (9, "clean " * 50_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, size int")
    items = spark.createDataFrame([(1, QUESTION, 0), (2, OTHER, 0), (3, None, 0), (4, "", 0), (5, "1 2 3 4 5 6 7 8 9 10 11 12 13", 0)], "item_id long, text string, windows int")
    got = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items).collect()}
    full = {k for k, r in got.items() if r.share == 1.0}
    assert full == {(1, 1), (2, 1), (None, 1), (4, 2)} and set(got) <= full | {(3, 1)}
    assert got[1, 1].verbatim and not got[2, 1].verbatim
    kept = sorted(r.doc_id for r in without_leaks(docs, items).select("doc_id").collect())
    assert [i for i in kept if i != 3] == [5, 6, 7, 8, 9]
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_names_do_not_depend_on_the_text_before_them(spark):
    apples = "{0} has 3 apples. {1} has 5 pears. {0} gives {1} 2 apples. How many apples does {0} have?"
    names = "Did Anna Maria Lopez meet Tom Miller?"
    items = spark.createDataFrame([(1, OTHER), (2, apples.format("Tom", "Anna")), (3, names), (4, "Cats often purr at night")], "item_id long, text string")
    rows = [(1, f"Exercise 5\n{OTHER} today"), (2, f"Exercise 5 {apples.format('Ben', 'Lea')}"), (3, f"so {names}"), (4, "Did Lea Sophie Klein meet Ben Fischer?"),
            (5, "Then cats often purr at night"), (6, "Exercise 5\nCats often purr at night"), (7, f"NOW {OTHER.upper()}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.verbatim for r in find_leaks(docs, items).collect()}
    assert got == {(1, 1): True, (2, 2): False, (3, 3): True, (5, 4): True, (6, 4): True, (7, 1): True}


def test_copies_may_have_other_punctuation(spark):
    items = spark.createDataFrame([(1, OTHER + "?"), (2, QUESTION + ".")], "item_id long, text string")
    copies = [f'He asked: "{OTHER}?" and left', f"so {OTHER} today", "Why do cats purr, so often?", f"({OTHER}?)", f"«{OTHER}?»", "Why do cats purr - so often?", "Why do dogs purr so often?",
              QUESTION.replace("station", "station,"), QUESTION.replace("minutes", "minutes,").replace("Alice", "'Robert'")]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).where("share = 1").collect()} == {*((i, 1) for i in range(5)), (7, 2), (8, 2)}


def test_windows_equal_a_search_through_all_texts(spark):
    """Questions without names, numbers or units, planted in other words: found where a window of 13 words stands."""
    rng = random.Random(3)
    word = [a + b for a in "bcdfg" for b in ("al", "en", "or")]
    questions = [[rng.choice(word) for _ in range(rng.choice([5, 13, 16]))] for _ in range(6)]
    docs = []
    for i in range(120):
        q = rng.choice(questions)
        a = rng.randrange(len(q))
        planted = q if i % 2 else q[a:rng.randint(a, len(q))]
        docs.append((i, [rng.choice(word) for _ in range(rng.randint(0, 9))] + planted + [rng.choice(word) for _ in range(4)]))
    want = {(i, k) for i, d in docs for k, q in enumerate(questions) for n in [min(13, len(q))]
            if {tuple(q[a:a + n]) for a in range(len(q) - n + 1)} & {tuple(d[a:a + n]) for a in range(len(d) - n + 1)}}
    frames = (spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (list(enumerate(questions)), "item_id")))
    assert {(r.doc_id, r.item_id) for r in find_leaks(*frames).collect()} == want and len(want) > 60
