"""Repeated passages against a comparison of every window with all others. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from flowlens.llm.repeated_passages import COVER, PERIOD, without_repeated_passages

WINDOW = 24


def brute_force(docs, window=WINDOW):
    words = {doc: (text or "").encode().split() for doc, text in docs}
    runs = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    result = {}
    for doc, w in words.items():
        gone = {i + k for i in range(len(w) - window + 1) if runs[tuple(w[i:i + window])] > 1 for k in range(window)}
        result[doc] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return result


def found(df):
    return {row["doc_id"]: (row["n_words"], row["n_removed"], row["kept_text"]) for row in df.collect()}


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_passages_at_every_distance(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage, short = fresh(WINDOW), fresh(WINDOW - 1)
    docs = [(i, " ".join(fresh(i) + passage + fresh(3))) for i in range(PERIOD + 1)]
    docs += [(100 + i, " ".join(fresh(i) + short + fresh(2))) for i in range(PERIOD)]
    twice = fresh(40)
    docs += [(200, "\n".join(twice + fresh(5) + twice)), (201, None), (202, ""), (203, " \t\n "), (204, "Ünï " * 60),
             (205, " ".join(w.upper() for w in passage)), (206, " ".join(fresh(30_000) + passage))]
    given = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    expected = brute_force(docs)
    assert found(without_repeated_passages(given, window=WINDOW)) == expected
    assert expected[0][1] == WINDOW and expected[100][1] == 0 and expected[200][1] == 80 and expected[205][1] == 0


def test_overlapping_copies_from_few_words(spark):
    rng = random.Random(7)
    base = [rng.choice("ab") for _ in range(400)]
    docs = []
    for i in range(60):
        at = rng.randrange(300)
        words = base[at:at + rng.randrange(10, 100)]
        if i % 3 and words:
            words[rng.randrange(len(words))] = "c"
        docs.append((i, " ".join(words)))
    assert found(without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), window=WINDOW)) == brute_force(docs)


def test_repeated_rows_missing_ids_and_own_columns(spark):
    text = " ".join(f"n{i}" for i in range(30))
    other = " ".join(f"m{i}" for i in range(30))
    rows = [(1, text, "x", 5), (1, text, "x", 5), (None, other, None, None), (None, "few words", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, doc int")
    result = without_repeated_passages(docs, window=WINDOW)
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in result.collect()) == [(0, 0), (0, 0), (1, 0), (1, 0)]
    copied = docs.union(docs.limit(1).selectExpr("2L", "text", "found", "doc"))
    assert {r["doc_id"]: r["n_removed"] for r in without_repeated_passages(copied, window=WINDOW).collect()} == {None: 0, 1: 30, 2: 30}
    assert without_repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        without_repeated_passages(docs, window=PERIOD)
