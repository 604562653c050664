"""Repair conversations: find the cheapest edits after which roles alternate as they should.

A repaired conversation is empty, or holds pairs of a user's and an assistant's turn, perhaps after a
system turn. Turns can be kept, given another role, deleted or inserted. Each state of a half-edited
conversation is a point of a lattice: how many turns are dealt with, and whose turn came last. Two
searches, from the start and from the end, each go on from their cheapest point until they have met
and no cheaper or equal meeting is left. Of all cheapest edits, those whose letters come first in
the alphabet are taken.

Long conversations are cut into stretches, searched for each pair of states at their ends; the
cheapest chain of stretches is the cheapest repair of the whole.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import saved
from flowlens.llm.turns import joined_digests, numbered

RECODE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SEARCHED_TURNS = 2_000
#: Codes are tiny, but searching takes time: turns that one task searches.
TASK_TURNS = 20_000
#: Last turn so far: none, system, user, assistant. Users follow all but users.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

#: A turn's code is the first letter of its role (``x`` for others); upper case if its text is cut off.
#: Turns that must go have a ``-`` after it, others a space.
CODE_CHARS = 2


def _after_keeping(state: int, letter: str) -> int | None:
    if letter == "s":
        return SYSTEM if state == NONE else None
    new = {"u": USER, "a": ASSISTANT}.get(letter)
    return new if new == FOLLOWS[state] else None


def _edits(codes: str, row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a point: letter, cost and the next point."""
    yield "I", INSERT, row, FOLLOWS[state]
    if row * CODE_CHARS < len(codes):
        letter, must_go = codes[row * CODE_CHARS], codes[row * CODE_CHARS + 1] == "-"
        yield "D", DELETE, row + 1, state
        if not must_go:
            cut_off = TRUNCATED * letter.isupper()
            yield "R", RECODE + cut_off, row + 1, FOLLOWS[state]
            kept = _after_keeping(state, letter.lower())
            if kept is not None:
                yield "K", cut_off, row + 1, kept


def _edits_before(codes: str, row: int, state: int) -> Iterator[tuple[int, int, int]]:
    """Points from which one edit leads to this one, with its cost."""
    for at in (row - 1, row):
        for old in range(4) if at >= 0 else ():
            for _, cost, next_row, new in _edits(codes, at, old):
                if (next_row, new) == (row, state):
                    yield cost, at, old


def cheapest_edits(codes: str, start: int = NONE, end: int = ASSISTANT) -> tuple[int, str, str] | None:
    """The least cost, its letters, and the state after each edit, from state ``start`` to ``end``.

    None if no edits lead there.
    """
    n = len(codes) // CODE_CHARS
    first, last = (0, start), (n, end)
    ahead, behind = {first: 0}, {last: 0}
    heaps = [(0, first)], [(0, last)]
    done: tuple[set, set] = set(), set()
    best = 0 if first == last else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, point = heapq.heappop(heaps[side])
        if point in done[side]:
            continue
        done[side].add(point)
        own, other = (ahead, behind)[side], (behind, ahead)[side]
        steps = _edits_before(codes, *point) if side else (step[1:] for step in _edits(codes, *point))
        for more, *to in steps:
            to, total = tuple(to), cost + more
            if total < own.get(to, total + 1):
                own[to] = total
                heapq.heappush(heaps[side], (total, to))
            if to in other and (best is None or total + other[to] < best):
                best = total + other[to]
    if best is None:
        return None

    # What is left to pay from each point on a cheapest way: known where the backward search has been,
    # and found from there back to the start.
    reached = {last: 0} | {point: behind[point] for point in done[1]}
    for point in sorted(done[0] - done[1], key=lambda p: (-ahead[p], -p[0])):
        for _, cost, *to in _edits(codes, *point):
            to = tuple(to)
            if to in reached and ahead[point] + cost + reached[to] == best:
                reached[point] = best - ahead[point]
                break
    letters, states, point, spent = [], [], first, 0
    while point != last:
        letter, cost, *to = min(step for step in _edits(codes, *point)
                                if reached.get(step[2:], best + 1) + spent + step[1] == best)
        point, spent = tuple(to), spent + cost
        letters.append(letter)
        states.append("-" if letter == "D" else str(point[1]))
    return best, "".join(letters), "".join(states)


@dataclass
class Repair:
    """``conversations``: faults and edits of each. ``turns``: their turns after repair, deleted ones included."""

    conversations: DataFrame
    turns: DataFrame


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of each stretch between each pair of states that its ends may have."""
    for batch in batches:
        found, illegal = [], []
        for stretch, is_last, codes in zip(*(batch.column(c).to_pylist() for c in ("stretch", "is_last", "codes")), strict=True):
            starts, ends = (range(4) if stretch else (NONE,)), ((NONE, ASSISTANT) if is_last else range(4))
            routes = []
            for start in starts:
                for end in ends:
                    edits = cheapest_edits(codes, start, end)
                    if edits is not None:
                        routes.append(dict(zip(("start", "end", "cost", "letters", "states"), (start, end, *edits), strict=True)))
            found.append(routes)
            letters = codes[::CODE_CHARS].lower()
            illegal.append(sum(letters[i:i + 2] not in LEGAL_PAIRS for i in range(len(letters) - 1)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("stretch"), pa.array(illegal, pa.int64()),
             pa.array([c[:1].lower() for c in batch.column("codes").to_pylist()], pa.string()),
             pa.array([c[-CODE_CHARS:][:1].lower() for c in batch.column("codes").to_pylist()], pa.string()),
             pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                                                 ("letters", pa.string()), ("states", pa.string())])))],
            ["conv_id", "stretch", "illegal", "begins", "stops", "routes"])


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest chain of each conversation's stretches."""
    for batch in batches:
        rows = []
        for conv, stretches in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            best, illegal, before = {NONE: (0, "", "")}, 0, ""
            for part in stretches:
                ways: dict[int, list] = {}
                for r in part["routes"]:
                    if r["start"] in best:
                        cost, letters, states = best[r["start"]]
                        ways.setdefault(r["end"], []).append((cost + r["cost"], letters + r["letters"], states + r["states"]))
                best = {end: min(found) for end, found in ways.items()}
                illegal += part["illegal"] + bool(before and before + part["begins"] not in LEGAL_PAIRS)
                before = part["stops"]
            cost, letters, states = min(best.values())
            rows.append({"conv_id": conv, "illegal": illegal, "cost": cost, "audit": letters, "states": states})
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("states", pa.string())]))


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit: its position, the turn that it takes (NULL for inserted ones) and the new role, if any."""
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("place", pa.int64()), ("new_role", pa.string())])
    for batch in batches:
        rows = []
        for conv, letters, states in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "states")), strict=True):
            place = 0
            for position, (letter, state) in enumerate(zip(letters, states, strict=True), 1):
                place += letter != "I"
                rows.append({"conv_id": conv, "position": position, "edit": letter, "place": None if letter == "I" else place,
                             "new_role": ROLES[int(state)] if letter in "IR" else None})
                if len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)


def repaired(turns: DataFrame) -> Repair:
    """Repair all conversations in ``turns`` (conv_id, turn, role, text).

    A turn's first fault counts: ``blank`` (NULL, or nothing but ASCII white space), ``duplicate`` (role and
    text of an earlier turn) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end). Blank and duplicate turns are
    deleted. Roles count by their first letters, in lower case. Costs: 2 for a new role, 3 to delete, 2 to
    insert an empty turn, and 1 for each truncated turn that stays.

    ``conversations``: conv_id, ``gaps`` (missing turn numbers), the numbers of faults and of ``illegal``
    neighbours in role, ``cost``, and ``audit``, the edits' first letters (Keep, Rerole, Delete, Insert).
    ``turns``: conv_id, ``position``, ``edit``, ``turn``, ``role``, ``text``. Turns are taken in order of their
    numbers, NULL first. Rows without ``conv_id`` are left out, and further columns ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    placed = saved(numbered(turns, {"turn": F.col("turn"), "role": role, "text": text}), "turns")
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    letter = F.substring("role", 1, 1)
    content = [F.xxhash64("role", "text"), F.xxhash64("text", F.lit(1), "role")]
    coded = placed.select("conv_id", "turn", "place", ending.alias("ending"), F.when(letter.isin("s", "u", "a"), letter).otherwise("x").alias("letter"),
                          *[c.alias(f"content_{i}") for i, c in enumerate(content)])
    first = F.min("place").over(Window.partitionBy("conv_id", "content_0", "content_1"))
    fault = F.when(F.col("ending") == "", "blank").when(F.col("place") > first, "duplicate").when(
        ~F.col("ending").isin(".", "!", "?"), "truncated").otherwise("")
    judged = saved(coded.withColumn("fault", fault).select("conv_id", "turn", "place", "letter", "fault"), "faults")

    code = F.concat(F.when(F.col("fault") == "truncated", F.upper("letter")).otherwise(F.col("letter")),
                    F.when(F.col("fault").isin("blank", "duplicate"), "-").otherwise(" "))
    in_order = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    tasks = math.ceil(judged.count() / TASK_TURNS) or 1
    stretches = judged.repartition(tasks, "conv_id").groupBy("conv_id", F.floor((F.col("place") - 1) / SEARCHED_TURNS).alias("stretch")).agg(
        F.array_join(F.transform(in_order, lambda x: x["code"]), "").alias("codes"))
    is_last = F.lead("stretch").over(Window.partitionBy("conv_id").orderBy("stretch")).isNull()
    routes = stretches.withColumn("is_last", is_last).mapInArrow(
        _routes, "conv_id long, stretch long, illegal long, begins string, stops string, "
                 "routes array<struct<start: int, end: int, cost: long, letters: string, states: string>>")
    chained = saved(routes.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stretch", "illegal", "begins", "stops", "routes")))
                                                  .alias("stretches")).mapInArrow(
        _chains, "conv_id long, illegal long, cost long, audit string, states string"), "repairs")

    count = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    gaps = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    faults = judged.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))
    conversations = faults.join(chained, "conv_id").select(*faults.columns, "illegal", "cost", "audit")

    edits = chained.mapInArrow(_applied, "conv_id long, position long, edit string, place long, new_role string")
    after = edits.join(placed, ["conv_id", "place"], "left").select(
        "conv_id", "position", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(conversations, after)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text of each of ``conversations``, those without turns included."""
    repair = repaired(turns)
    lines = repair.turns.where("edit <> 'D'").withColumn("piece", F.concat("role", F.lit(":"), "text"))
    digests = joined_digests(lines, ["conv_id"], ["position"], "\n")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return ids.join(repair.conversations, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id", *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
