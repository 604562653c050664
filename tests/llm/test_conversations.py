"""Prefix tries and repairs of conversations against plain versions. All turns are made up."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from flowlens.llm import conversation_repair, turns
from flowlens.llm.conversation_repair import cheapest_edits, repair_report, repaired
from flowlens.llm.prefix_trie import prefix_trie, trie_report

SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def in_order(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [row[2:] for row in sorted(listed)] for conv, listed in found.items()}


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
                   digest(",".join(str(c) for c in members[n] if len(conversations[c]) == len(n)))) for n in members)


def trie_rows(trie):
    return sorted(tuple(-1 if value is None else value for value in row) for row in trie_report(trie).collect())


@pytest.mark.parametrize("stretch", [10_000, 2])
def test_trie_matches_plain_version(spark, monkeypatch, stretch):
    monkeypatch.setattr(turns, "STRETCH_TURNS", stretch)
    rng = random.Random(stretch)
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 9)):
            words = rng.choice(["", "Grüße", "hello", None]) if turn < 4 else f"{rng.randrange(3)}"
            rows.append((conv * 7, None if turn == 0 and conv % 5 == 0 else turn, rng.choice(["user", "assistant", None]), words))
    rows += [(10_000 + conv, turn, "user", "same") for conv in range(50) for turn in range(6)]
    given = spark.createDataFrame(rows, SCHEMA).repartition(4)
    further = spark.createDataFrame([(5,), (7,), (None,)], "conv_id long")
    assert trie_rows(prefix_trie(given, further)) == plain_trie(in_order(rows) | {5: []})


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie_rows(prefix_trie(none)) == []
    only = spark.createDataFrame([(3,), (12,)], "conv_id long")
    assert trie_rows(prefix_trie(none, only)) == plain_trie({3: [], 12: []})
    assert trie_rows(prefix_trie(spark.createDataFrame([(None, 1, "user", "x")], SCHEMA))) == []


def plain_edits(codes, start, end):
    """Cheapest, then least letters, by going through whole edit sequences in that order."""
    queue, seen = [(0, "", 0, start)], set()
    while queue:
        cost, letters, row, state = heapq.heappop(queue)
        if (row, state) == (len(codes) // 2, end):
            return cost, letters
        if (row, state) not in seen:
            seen.add((row, state))
            for letter, more, *to in conversation_repair._edits(codes, row, state):
                heapq.heappush(queue, (cost + more, letters + letter, *to))
    return None


def test_search_matches_plain_search():
    rng = random.Random(3)
    for _ in range(4000):
        codes = "".join(rng.choice(["s ", "u ", "a ", "x ", "U ", "A ", "u-", "a-"]) for _ in range(rng.randrange(8)))
        for start, end in ((0, 0), (0, 3), (1, 2), (2, 3), (3, 2), (3, 3)):
            found = cheapest_edits(codes, start, end)
            assert (found and found[:2]) == plain_edits(codes, start, end), (codes, start, end)


def test_repair_of_each_fault(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 3, "user", "Hi!"), (2, 4, "assistant", " \n"), (2, 5, "assistant", "I was cut o"),
        (3, 0, "user", "One?"), (3, 1, "user", "Two."),
        (4, None, "assistant", None), (4, None, None, "Who?"),
        (None, 1, "user", "Lost."),
    ]
    given = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as place", "'x' as fault")
    ids = given.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    got = {row[0]: tuple(row)[1:] for row in repair_report(given, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (2, 1, 1, 1, 2, 7, "KDDK", digest("user:Hi!\nassistant:I was cut o")),
        3: (0, 0, 0, 0, 1, 2, "KR", digest("user:One?\nassistant:Two.")),
        4: (0, 1, 0, 0, 1, 6, "DD", digest("")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert repair_report(given.limit(0), ids.limit(0)).count() == 0


def test_repair_does_not_depend_on_stretches(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(conv, turn, rng.choice(["user", "assistant", "tool", "system"]), rng.choice(["", f"{turn}.", f"{turn}", "Yes."]))
            for conv in range(40) for turn in range(rng.randrange(1, 14))]
    given = spark.createDataFrame(rows, SCHEMA)
    whole = {tuple(row) for row in repaired(given).conversations.collect()}
    monkeypatch.setattr(turns, "STRETCH_TURNS", 3)
    monkeypatch.setattr(conversation_repair, "SEARCHED_TURNS", 3)
    assert {tuple(row) for row in repaired(given).conversations.collect()} == whole
