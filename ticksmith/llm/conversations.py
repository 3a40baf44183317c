"""Damaged conversations and the cheapest edits that repair them.

A repaired conversation is empty, or has an optional first turn of the system
and then turns of user and assistant in pairs.  Each row can be kept, given
another role or deleted, and rows can be inserted.  With the rows read so far
and the role that came last as a node, the edits are the edges of a lattice, and
a repair is a path through it.

The search runs from both ends of the lattice, by Dijkstra's algorithm on two
heaps.  It goes on until no crossing of the two can be as cheap as the best one,
so that all equally cheap repairs are known, and then takes the one whose
initials come first in the alphabet.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.session import materialize

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# What came last: nothing, the system, the user, the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # by relabelling or inserting
BEFORE = {state: [s for s in range(4) if NEXT[s, DUE[s]] == state] for state in range(4)}
ROLES = {"u": b"user", "a": b"assistant"}
# A row is one character: its role's initial, in upper case if its text is cut
# off; ? for another role, ! if its text is cut off too; x if it has to go.
GONE = "x"
SPACE = " \t\n\v\f\r"
LONGEST_REMEMBERED = 64


def _cost_to_leave(row: str) -> int:
    return CUT_OFF if row == "!" or row.isupper() else 0


def steps(rows: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits at a node: initial, cost and the node each leads to."""
    due = NEXT[state, DUE[state]]
    if at < len(rows):
        row = rows[at]
        yield "D", DELETE, at + 1, state
        if row != GONE:
            if (state, row.lower()) in NEXT:
                yield "K", _cost_to_leave(row), at + 1, NEXT[state, row.lower()]
            yield "R", RELABEL + _cost_to_leave(row), at + 1, due
    yield "I", INSERT, at, due


def steps_to(rows: str, at: int, state: int) -> Iterator[tuple[int, int, int]]:
    """The cost of each edit that leads to a node and the node it comes from."""
    if at:
        row = rows[at - 1]
        yield DELETE, at - 1, state
        if row != GONE:
            yield from ((_cost_to_leave(row), at - 1, was) for was in range(4) if NEXT.get((was, row.lower())) == state)
            yield from ((RELABEL + _cost_to_leave(row), at - 1, was) for was in BEFORE[state])
    yield from ((INSERT, at, was) for was in BEFORE[state])


def cheapest_edits(rows: str) -> tuple[int, str]:
    """The cost of the cheapest repair and its edits' initials.

    Of equally cheap repairs, the one whose initials sort first.
    """
    ends = [(len(rows), START), (len(rows), ASSISTANT)]
    known = [{(0, START): 0}, dict.fromkeys(ends, 0)]
    heaps = [[(0, 0, START)], [(0, *end) for end in ends]]
    done: list[dict] = [{}, {}]
    best = None if rows else 0
    while all(heaps) and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(len(heaps[1]) < len(heaps[0]))
        cost, *node = heapq.heappop(heaps[side])
        node = tuple(node)
        if node in done[side]:
            continue
        done[side][node] = cost
        edges = steps_to(rows, *node) if side else (step[1:] for step in steps(rows, *node))
        for more, *other in edges:
            other = tuple(other)
            if cost + more < known[side].get(other, cost + more + 1):
                known[side][other] = cost + more
                heapq.heappush(heaps[side], (cost + more, *other))
            if other in known[1 - side]:
                whole = cost + more + known[1 - side][other]
                best = whole if best is None else min(best, whole)
    # What is left to pay from a node: known behind the crossings, and from
    # there carried back to the start, over the nodes in reverse order.
    left = dict.fromkeys(ends, 0) | done[1]
    for node in reversed(done[0]):
        if node not in left:
            ways = [cost + left[tuple(to)] for _, cost, *to in steps(rows, *node) if tuple(to) in left]
            if ways:
                left[node] = min(ways)
    # An edit leads from a node to one other, so initials tell repairs apart.
    node, audit = (0, START), []
    while node not in ends or left[node]:
        initial, node = min(
            (initial, tuple(to)) for initial, cost, *to in steps(rows, *node) if left.get(tuple(to), best + 1) + cost == left[node]
        )
        audit.append(initial)
    return best, "".join(audit)


remembered_edits = lru_cache(100_000)(cheapest_edits)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            (remembered_edits if len(rows) <= LONGEST_REMEMBERED else cheapest_edits)(rows)
            for rows in batch.column("rows").to_pylist()
        ]
        costs, audits = pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), costs, audits], ["conv_id", "cost", "audit"])


class Repair:
    """Carries out the edits of one conversation, row by row, into a hash."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, START
        self.hash, self.empty = hashlib.sha256(), True

    def write(self, role: bytes, text: bytes) -> None:
        self.hash.update(b"".join([b"" if self.empty else b"\n", role, b":", text]))
        self.empty = False
        self.state = NEXT[self.state, role[:1].decode()]

    def insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self.write(ROLES[DUE[self.state]], b"")
            self.at += 1

    def row(self, role: bytes, text: bytes) -> None:
        self.insert()
        edit = self.audit[self.at]
        if edit != "D":
            self.write(role if edit == "K" else ROLES[DUE[self.state]], text)
        self.at += 1

    def digest(self) -> str:
        self.insert()
        return self.hash.hexdigest()


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation and place; the audit is the first."""
    current, repair = None, None
    for batch in batches:
        ids, hashes = [], []
        roles, texts = batch.column("role").cast(pa.binary()), batch.column("text").cast(pa.binary())
        for number, conversation in enumerate(batch.column("conv_id")):
            if batch.column("place")[number].as_py() == 0:
                if repair:
                    ids.append(current)
                    hashes.append(repair.digest())
                current, repair = conversation.as_py(), Repair(texts[number].as_py().decode())
            else:
                repair.row(roles[number].as_py(), texts[number].as_py())
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column("conv_id").type), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])
    if repair:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch.column("conv_id").type), pa.array([repair.digest()])], ["conv_id", "repaired_sha256"])


def _row_code(initial: Column, fault: Column) -> Column:
    known = initial.isin("s", "u", "a")
    return (
        F.when(fault.isin("blank", "duplicate"), GONE)
        .when(fault == "truncated", F.when(known, F.upper(initial)).otherwise("!"))
        .otherwise(F.when(known, initial).otherwise("?"))
    )


def with_faults(turns: DataFrame) -> DataFrame:
    """Add each row's ``place`` in its conversation, from 1, and its first
    ``fault``: blank, duplicate, truncated or null."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    return (
        turns.withColumn("place", F.row_number().over(order).cast("long"))
        .withColumn("_copy", F.row_number().over(same))
        .withColumn(
            "fault",
            F.when(last == "", "blank").when(F.col("_copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"),
        )
        .drop("_copy")
    )


def repaired(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Rows are taken by turn, nulls first, and rows of one turn by role and text.
    Nulls in role or text count as one space.  Returns for each conv_id, null
    included, gaps, blank, duplicate, truncated, illegal, cost, audit and
    repaired_sha256, the hash of the repaired ``role:text`` lines.

    An audit has a letter for each row, so a conversation's letters have to fit
    in one value; its texts are hashed as they come and never held together.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    initial = F.substring("role", 1, 1)
    order = Window.partitionBy("conv_id").orderBy("place")
    pair = F.concat(F.lag(initial).over(order), initial)  # null in the first row
    rows = with_faults(turns).withColumn("illegal", ~pair.isin("su", "ua", "au"))
    rows = materialize(rows.withColumn("new_turn", ~F.col("turn").eqNullSafe(F.lag("turn").over(order)) & F.col("turn").isNotNull()))
    count = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    code = F.struct("place", _row_code(initial, F.col("fault")).alias("code"))
    codes = F.transform(F.array_sort(F.collect_list(code)), lambda row: row["code"])
    found = materialize(
        rows.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
            *count,
            F.count_if("illegal").alias("illegal"),
            F.array_join(codes, "").alias("rows"),
        )
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    audits = materialize(found.select("conv_id", "rows").mapInArrow(_audits, f"conv_id {kind}, cost long, audit string"))
    first = audits.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    lines = first.unionByName(rows.select("conv_id", "place", "role", "text"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    hashes = lines.mapInArrow(_hashes, f"conv_id {kind}, repaired_sha256 string")
    return _joined(_joined(found.drop("rows"), audits), hashes)


def _joined(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnRenamed("conv_id", "_conv_id")
    return left.join(right, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")
