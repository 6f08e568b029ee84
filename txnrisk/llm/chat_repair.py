"""Repairing the structure of damaged conversations with the cheapest edits.

A conversation must be empty, or an optional system turn and then pairs of a user and an assistant turn.
Turns may be kept, given another role or deleted, and empty ones inserted, each at a cost. The edits span
a lattice: a place is how many turns are dealt with and where in the order of roles the result stands.
Dijkstra's search runs from both ends of it, always on the side whose next place is nearer, until no path
through an unseen crossing can be as cheap as the best one. Of all equally cheap ways, the one is taken
whose audit (the initials of its edits in order) comes first in the alphabet.

Turns are judged first: a blank one has no characters but white space, a duplicate repeats the role and text
of an earlier turn, a truncated one doesn't end in a full stop, question or exclamation mark. Blank and
duplicate turns must go; truncated ones may stay, at a cost.

Rules for odd rows: a null role or text is one space; turns without a number come first; turns of the same
number follow by role and text; a role is known by its first letter; other columns are ignored, whatever
their names. An empty table gives an empty result. A conversation is one task's work, and so its texts must
fit into memory; the search needs a few numbers for each turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import limit_batches

SPACES = " \t\n\v\f\r"
#: Where the roles of the result stand, and which initials may follow: at the start, after a system turn,
#: after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {
    START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER},
}
COMPLETE = (START, ASSISTANT)
#: Roles that an edit can give, by their initials.
GIVEN = {"u": "user", "a": "assistant"}
#: Costs of the edits, and of leaving a truncated turn in. Keeping a turn is free.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
FAULTS = ("blank", "duplicate", "truncated")


def judge(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text), or None."""
    seen, found = set(), []
    for turn in turns:
        end = turn[1].rstrip(SPACES)[-1:]
        found.append("blank" if not end else "duplicate" if turn in seen else None if end in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and audit of the edits that put turns with these initials of roles and faults in order."""
    n = len(initials)
    Place = tuple[int, int]

    def ahead(place: Place) -> Iterator[tuple[str, int, Place]]:
        """Edits that lead on from a place, in the order of their letters."""
        at, state = place
        if at < n:
            yield "D", DELETE, (at + 1, state)
        for initial in GIVEN:
            if initial in FOLLOWS[state]:
                yield "I", INSERT, (at, FOLLOWS[state][initial])
        if at < n and faults[at] not in ("blank", "duplicate"):
            left = TRUNCATED if faults[at] else 0
            if initials[at] in FOLLOWS[state]:
                yield "K", left, (at + 1, FOLLOWS[state][initials[at]])
            for initial in GIVEN:
                if initial in FOLLOWS[state]:
                    yield "R", REROLE + left, (at + 1, FOLLOWS[state][initial])

    def back(place: Place) -> Iterator[tuple[str, int, Place]]:
        """Edits that lead to a place, with where they start."""
        for at in {max(place[0] - 1, 0), place[0]}:
            for state in FOLLOWS:
                for letter, cost, reached in ahead((at, state)):
                    if reached == place:
                        yield letter, cost, (at, state)

    # Costs from the start and to the end. Places of equal cost are taken in the order of the turns, since
    # keeping a turn may cost nothing.
    costs = {(0, START): 0}, {(n, state): 0 for state in COMPLETE}
    heaps = tuple([(0, 0, place) for place in side] for side in costs)
    settled, best = (set(), set()), float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = heaps[0][0] > heaps[1][0]
        cost, _, place = heappop(heaps[side])
        if place in settled[side]:
            continue
        settled[side].add(place)
        for _, more, other in (back if side else ahead)(place):
            if cost + more < costs[side].get(other, float("inf")):
                costs[side][other] = cost + more
                heappush(heaps[side], (cost + more, n - other[0] if side else other[0], other))
        for seen in (place, *(other for _, _, other in (back if side else ahead)(place))):
            best = min(best, costs[0].get(seen, float("inf")) + costs[1].get(seen, float("inf")))

    # Every cheapest way crosses from one search to the other. Mark those in the first half by going back
    # from all crossings, then walk from the start, taking the first letter that stays on a cheapest way.
    to_start, to_end = costs
    open_places = [place for place, cost in to_start.items() if cost + to_end.get(place, float("inf")) == best]
    marked = set(open_places)
    while open_places:
        place = open_places.pop()
        for _, cost, before in back(place):
            if before not in marked and before in settled[0] and to_start[before] + cost == to_start[place]:
                marked.add(before)
                open_places.append(before)
    place, spent, audit = (0, START), 0, []
    while spent < best or place[0] < n:
        letter, cost, place = next(
            edit for edit in ahead(place)
            if spent + edit[1] + to_end.get(edit[2], float("inf")) == best
            or edit[2] in marked and spent + edit[1] == to_start[edit[2]]
        )
        spent += cost
        audit.append(letter)
    return int(best), "".join(audit)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits of an audit."""
    rest, state, result = iter(turns), START, []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter in "IR":
            role = next(GIVEN[initial] for initial in FOLLOWS[state] if initial in GIVEN)
        state = FOLLOWS[state][role[:1]]
        result.append((role, text))
    return result


def repair(turns: DataFrame) -> DataFrame:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text).

    One row per conversation: conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate and truncated (turns with that fault), illegal (neighbours whose roles may not follow one
    another), cost, audit, and the repaired turns as (role, text).
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for given in batch.column(1).to_pylist():
                numbers = {t["turn"] for t in given} - {None}
                said = [(t["role"], t["text"]) for t in given]
                initials, faults = [role[:1] for role, _ in said], judge(said)
                cost, audit = cheapest_edits(initials, faults)
                found.append({
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{fault: faults.count(fault) for fault in FAULTS},
                    "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                    "cost": cost, "audit": audit,
                    "repaired": [{"role": role, "text": text} for role, text in apply_edits(said, audit)],
                })
            columns = pa.array(found, pa.struct([
                *((name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")), ("audit", pa.string()),
                ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
            ]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns.flatten()], [
                "conv_id", *(field.name for field in columns.type)
            ])

    limit_batches(turns.sparkSession)
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(
        rows, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, "
        "truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>",
    )


def repair_digests(turns: DataFrame) -> DataFrame:
    """``repair`` with a digest of the repaired turns, as lines of role and text, in their place."""
    lines = F.concat_ws("\n", F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])))
    return repair(turns).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
