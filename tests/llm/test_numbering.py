"""Gapless numbers within groups that are cut into chunks."""

import re

import pytest
from pyspark.sql import functions as F

from ticksmith.llm import numbering


@pytest.fixture
def stored_groups(spark, monkeypatch):
    """Groups of several chunks, one of them null, too large to broadcast."""
    monkeypatch.setattr(numbering, "ROWS_PER_CHUNK", 100)
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    kind = F.when(F.col("id") % 3 > 0, F.col("id") % 3)
    yield spark.range(900).select("id", kind.alias("kind"), F.repeat(F.lit("x"), 50).alias("payload")).checkpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)


def test_every_group_is_numbered_from_0_without_gaps(stored_groups):
    rows = numbering.numbered(stored_groups, "kind", ["id"], ["id"], "number").collect()
    for kind in (None, 1, 2):
        assert sorted(r.number for r in rows if r.kind == kind) == list(range(300))


def test_rows_are_shuffled_once(stored_groups, capsys):
    numbering.numbered(stored_groups, "kind", ["id"], ["id"], "number").explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len(exchanges) > 1
    assert sum("payload" in columns for columns in exchanges) == 1
