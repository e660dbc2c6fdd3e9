"""Cheapest repairs of damaged conversations.

A whole conversation is an optional system turn, then user and assistant in turns. A repair
keeps, reroles or deletes turns and inserts empty ones. How far a repair has got is an item:
the turns read and the role said last. An edit deduces an item from another at a cost, and
Knuth's algorithm finalises items from an agenda, cheapest first, until the goal.

Conversations are cut into blocks of some turns. A block's cheapest repairs from each role to
each role are deduced where its turns lie, and then serve as single edits of the whole
conversation, so even one that holds a large share of all turns is repaired in many tasks.
Only its hash is taken in one, from a stream of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.saved import saved

BLOCK = 64  # turns
BLANKS = " \t\n\v\f\r"
RULES = {"keep": 0, "rerole": 2, "insert": 2, "delete": 3, "truncated": 1}
BEGIN, SYSTEM, USER, ASSISTANT = range(4)  # the role said last
# From each role, which initials may follow, and the role to insert.
FOLLOWS = {BEGIN: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ADDED = {BEGIN: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

PATH = "struct<first: int, last: int, cost: bigint, audit: string>"
FACTS = (
    "struct<first_turn: bigint, last_turn: bigint, turns: bigint, first_role: string, last_role: string,"
    " blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint>"
)
PATHS_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
FACTS_TYPE = pa.struct(
    [(c, pa.int64()) for c in ("first_turn", "last_turn", "turns")] + [(c, pa.string()) for c in ("first_role", "last_role")]
    + [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal")]
)
ROUTE_TYPE = pa.list_(pa.struct([("block", pa.int64()), ("first", pa.int32()), ("audit", pa.string())]))

Edit = tuple[int, str, int, int]  # cost, audit, and the item it leads to: place and role


def lightest(start: int, edits: Callable[[int, int], Iterable[Edit]], goals: frozenset = frozenset()) -> dict:
    """The cheapest (cost, audit) of every item that can be deduced from (0, start), each with
    the item before it; with ``goals``, only until one of them is final.

    Equal costs go to the least audit. Costs only grow along a deduction, and of two repairs
    of the same item and cost neither audit begins with the other, so what is taken from
    the agenda first is final.
    """
    agenda, final = [(0, "", (0, start), (0, start))], {}
    while agenda:
        cost, audit, item, before = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, audit, before
        if item in goals:
            break
        for more, letters, *onward in edits(*item):
            if tuple(onward) not in final:
                heappush(agenda, (cost + more, audit + letters, tuple(onward), item))
    return final


def fault(text: str, seen: bool) -> str | None:
    said = text.strip(BLANKS)
    return "blank" if not said else "duplicate" if seen else "truncated" if said[-1] not in ".!?" else None


def block_paths(turns: list[tuple[str, str | None, int]]) -> list[dict]:
    """The cheapest repairs of some turns, from each role to each role. A turn is its role,
    its fault and how often it stands there; all but the first are duplicates."""

    def edits(place: int, last: int) -> Iterator[Edit]:
        after = FOLLOWS[last][ADDED[last][0]]
        yield RULES["insert"], "I", place, after
        if place == len(turns):
            return
        role, wrong, times = turns[place]
        copies, cost = "D" * (times - 1), RULES["delete"] * (times - 1)
        yield cost + RULES["delete"], "D" + copies, place + 1, last
        if wrong in ("blank", "duplicate"):
            return
        cost += RULES["truncated"] if wrong else 0
        yield cost + RULES["rerole"], "R" + copies, place + 1, after
        if role[:1] in FOLLOWS[last]:
            yield cost + RULES["keep"], "K" + copies, place + 1, FOLLOWS[last][role[:1]]

    return [
        {"first": first, "last": last, "cost": cost, "audit": audit}
        for first in FOLLOWS
        for (place, last), (cost, audit, _) in lightest(first, edits).items()
        if place == len(turns)
    ]


def _illegal(before: str, after: str) -> bool:
    return before[:1] + after[:1] not in ("su", "ua", "au")


def _facts(rows: list[tuple]) -> dict:
    turns, roles = [r[1] for r in rows], [r[2] for r in rows]
    found = {"first_turn": None, "last_turn": None, "turns": len({t for t in turns if t is not None})}
    if known := [t for t in turns if t is not None]:
        found |= {"first_turn": known[0], "last_turn": known[-1]}
    found |= {k: 0 for k in ("blank", "duplicate", "truncated")}
    for _, _, _, text, seen, times in rows:
        if wrong := fault(text, seen):
            found[wrong] += 1
        found["blank" if wrong == "blank" else "duplicate"] += times - 1
    between = sum(_illegal(a, b) for a, b in zip(roles, roles[1:], strict=False))
    return found | {"first_role": roles[0], "last_role": roles[-1], "illegal": between + sum(r[5] - 1 for r in rows)}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of at most BLOCK turns of one conversation, from turns in order."""
    number = TaskContext.get().partitionId() << 36
    rows: list[tuple] = []

    def block() -> pa.RecordBatch:
        paths = block_paths([(role, fault(text, seen), times) for _, _, role, text, seen, times in rows])
        columns = [
            pa.array([rows[0][0]], pa.int64()), pa.array([number], pa.int64()), pa.array([[r[2] for r in rows]], pa.list_(pa.string())),
            pa.array([[r[3] for r in rows]], pa.list_(pa.string())), pa.array([[r[5] for r in rows]], pa.list_(pa.int64())),
            pa.array([paths], PATHS_TYPE), pa.array([_facts(rows)], FACTS_TYPE),
        ]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "block", "roles", "texts", "times", "paths", "facts"])

    def grouped() -> Iterator[pa.RecordBatch]:
        nonlocal number, rows
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if rows and (len(rows) == BLOCK or rows[0][0] != row[0]):
                    yield block()
                    number, rows = number + 1, []
                rows.append(row)
        if rows:
            yield block()

    return joined(grouped())


def joined(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Small batches put together, as each costs a message."""
    some: list[pa.RecordBatch] = []
    for batch in batches:
        some.append(batch)
        if len(some) == rows:
            yield pa.concat_batches(some)
            some = []
    if some:
        yield pa.concat_batches(some)


def compose(blocks: list[dict]) -> dict:
    """The counts, cost and audit of a conversation from its blocks in order, and by which
    repair its route passes each block."""

    def edits(place: int, last: int) -> Iterator[Edit]:
        if place < len(blocks):
            for path in blocks[place]["paths"]:
                if path["first"] == last:
                    yield path["cost"], path["audit"], place + 1, path["last"]

    end = frozenset({(len(blocks), BEGIN), (len(blocks), ASSISTANT)})
    final = lightest(BEGIN, edits, end)
    item = next(reversed(final))
    cost, audit, _ = final[item]
    route = []
    while item[0]:
        before = final[item][2]
        piece = next(p for p in blocks[before[0]]["paths"] if (p["first"], p["last"]) == (before[1], item[1]))
        route.append({"block": blocks[before[0]]["block"], "first": before[1], "audit": piece["audit"]})
        item = before
    facts = [b["facts"] for b in blocks]
    found = {k: sum(f[k] for f in facts) for k in ("blank", "duplicate", "truncated", "illegal", "turns")}
    found["illegal"] += sum(_illegal(a["last_role"], b["first_role"]) for a, b in zip(facts, facts[1:], strict=False))
    known = [f for f in facts if f["first_turn"] is not None]
    turns = found.pop("turns") - sum(a["last_turn"] == b["first_turn"] for a, b in zip(known, known[1:], strict=False))
    gaps = known[-1]["last_turn"] - known[0]["first_turn"] + 1 - turns if known else 0
    return found | {"gaps": gaps, "cost": cost, "audit": audit, "route": route[::-1]}


def repaired_turns(roles: list[str], texts: list[str], times: list[int], last: int, audit: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn that an audit leaves or inserts."""
    turns = iter([(role, text) for role, text, n in zip(roles, texts, times, strict=True) for _ in range(n)])
    for edit in audit:
        role, text = (ADDED[last], "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = ADDED[last] if edit == "R" else role
        last = FOLLOWS[last][role[:1]]
        yield role, text


def turns_in_order(turns: DataFrame) -> DataFrame:
    """Distinct turns by conversation, turn, role and text, over many tasks: how often each
    is there (times), and whether its role and text stand at an earlier turn (seen)."""
    columns = ["conv_id", "turn", "role", "text"]
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = plain.groupBy(*columns).agg(F.count(F.lit(1)).alias("times"))
    again = rows.groupBy("conv_id", "role", "text").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("places"))
    again = again.where("places > 1").select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("text").alias("_text"), "first")
    same = rows["conv_id"].eqNullSafe(again["_conv"]) & (rows["role"] == again["_role"]) & (rows["text"] == again["_text"])
    seen = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    marked = rows.join(again, same, "left").select(*columns, seen.alias("seen"), "times")
    return marked.repartitionByRange(*columns).sortWithinPartitions(*columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    A turn without a text is blank, one whose role and text came earlier a duplicate; both
    must go. One that does not end like a sentence is truncated and costs more to keep. Turns
    follow each other by turn, null first, then by role and text. The result has conv_id, the
    gaps between turns, the number of blank, duplicate, truncated turns and illegal
    neighbours, the cost, the audit (a letter per edit: Keep, Rerole, Delete, Insert) and the
    hash of the repaired turns. Rows without a conv_id form one conversation.
    """
    kinds = f"conv_id bigint, block bigint, roles array<string>, texts array<string>, times array<bigint>, paths array<{PATH}>, facts {FACTS}"
    blocks = saved(turns_in_order(turns).mapInArrow(_blocks, kinds), "turn-blocks")
    parts = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "paths", "facts"))).alias("blocks"))

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [compose(b) for b in batch.column("blocks").to_pylist()]
            counts = [pa.array([f[c] for f in found], pa.int64()) for c in COUNTS]
            audit = pa.array([f["audit"] for f in found], pa.string())
            route = pa.array([f["route"] for f in found], ROUTE_TYPE)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *counts, audit, route], ["conv_id", *COUNTS, "audit", "route"])

    numbers = ", ".join(f"{c} bigint" for c in COUNTS)
    routes = parts.mapInArrow(composed, f"conv_id bigint, {numbers}, audit string, route array<struct<block: bigint, first: int, audit: string>>")
    # What is known of the whole conversation travels with its first block.
    steps = routes.select(F.struct(*COUNTS, "audit").alias("whole"), F.posexplode("route").alias("at", "step"))
    steps = steps.select(F.when(F.col("at") == 0, F.col("whole")).alias("whole"), "step.*").withColumnRenamed("audit", "edits")
    pieces = steps.join(blocks.select("conv_id", "block", "roles", "texts", "times"), "block")
    pieces = pieces.select("conv_id", "block", "whole", "roles", "texts", "times", "first", "edits")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, digest, begun = None, hashlib.sha256(), False

        def row() -> pa.RecordBatch:
            values = [whole[0], *[whole[1][c] for c in COUNTS], whole[1]["audit"], digest.hexdigest()]
            types = [pa.int64()] * (1 + len(COUNTS)) + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], ["conv_id", *COUNTS, "audit", "repaired_sha256"])

        for batch in batches:
            for conv_id, _, known, *turns, last, audit in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if known is not None:
                    if whole is not None:
                        yield row()
                    whole, digest, begun = (conv_id, known), hashlib.sha256(), False
                for role, text in repaired_turns(*turns, last, audit):
                    digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                    begun = True
        if whole is not None:
            yield row()

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.mapInArrow(lambda b: joined(hashed(b)), f"conv_id bigint, {numbers}, audit string, repaired_sha256 string")
