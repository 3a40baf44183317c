"""Repair of conversations against a search through all edits.

All turns are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from ticksmith.llm import conversations

LEGAL = re.compile("(s?(ua)+)?")


def all_repairs(rows, most_inserted):
    """Cost, initials and roles of every way to edit the rows."""
    inserted = [""] + ["".join(p) for n in range(1, most_inserted + 1) for p in itertools.product("ua", repeat=n)]
    ways = [(0, "", "")]
    for row in [*rows, None]:
        more = 5 if row and (row.isupper() or row == "!") else 0
        edits = [(0, "", "")] if row is None else [(2, "D", "")]
        if row not in (None, "x"):
            edits += [(more, "K", row.lower()), (1 + more, "R", "u"), (1 + more, "R", "a")]
        ways = [
            (c + 5 * len(new) + cost, a + "I" * len(new) + initial, r + new + role)
            for c, a, r in ways
            for new in inserted
            if a.count("I") + len(new) <= most_inserted
            for cost, initial, role in edits
        ]
    return min((c, a) for c, a, r in ways if LEGAL.fullmatch(r))


def test_edits_are_the_cheapest_and_first_in_order():
    for length in range(4):
        for rows in itertools.product("suaSUAx?!", repeat=length):
            rows = "".join(rows)
            assert conversations.cheapest_edits(rows) == all_repairs(rows, 2), rows
    rng = random.Random(4)
    for _ in range(150):
        rows = "".join(rng.choice("suauauaUAx?") for _ in range(rng.randrange(4, 6)))
        assert conversations.cheapest_edits(rows) == all_repairs(rows, 2), rows


def test_long_conversations_are_repaired():
    rows = "s" + "ua" * 5000 + "u" + "ua" * 5000
    cost, audit = conversations.cheapest_edits(rows)
    assert cost == 2 and len(audit) == len(rows) and audit.count("D") == 1


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture
def found(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 4, "assistant", "Yes."), (2, None, "user", "Why?"), (2, 4, "assistant", "Yes."), (2, 7, "user", "cut off \n"),
        (3, 0, "tool", "Ran."), (3, 1, None, "Done."),
        (4, 0, "user", None), (4, 1, "assistant", "\t"),
        (5, None, "user", "Alone."),
        (None, 0, "user", "é?"), (None, 1, "assistant", "漢。."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("place", F.lit("x")).withColumn("rows", F.lit("y")).repartition(5)
    return {r.conv_id: r for r in conversations.repaired(turns).collect()}


def test_faults_and_repairs(found):
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {i: tuple(r[c] for c in columns) for i, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 1, 4, "KKDD"),
        3: (0, 0, 0, 0, 1, 2, "RR"),
        4: (0, 2, 0, 0, 0, 4, "DD"),
        5: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert found[1].repaired_sha256 == digest("user:Hi.", "assistant:Hello!")
    assert found[2].repaired_sha256 == digest("user:Why?", "assistant:Yes.")
    assert found[3].repaired_sha256 == digest("user:Ran.", "assistant:Done.")
    assert found[4].repaired_sha256 == found[5].repaired_sha256 == digest()
    assert found[None].repaired_sha256 == digest("user:é?", "assistant:漢。.")


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repaired(turns).count() == 0
