"""Conversation repair against trying every list of edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tabulon.llm import conversation_repair
from tabulon.llm.conversation_repair import repair_conversations

SOUND = re.compile("(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string"


def plain_repair(turns):
    """The cheapest edits of a short conversation of (role, text, must go, cut off), by trying all."""
    best = None
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    edits = [[("D", None), *([] if gone else [("K", role), ("R", "user"), ("R", "assistant")])] for role, _, gone, _ in turns]
    for before in product(inserts, repeat=len(turns) + 1):
        if sum(map(len, before)) > 2:
            continue
        for chosen in product(*edits):
            cost, audit, lines = 0, "", []
            for i, added in enumerate(before):
                cost, audit = cost + 5 * len(added), audit + "I" * len(added)
                lines += [(role, "") for role in added]
                if i < len(turns):
                    edit, role = chosen[i]
                    audit += edit
                    cost += {"K": 0, "R": 1, "D": 2}[edit] + 5 * (edit != "D" and turns[i][3])
                    lines += [(role, turns[i][1])] if role is not None else []
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in lines)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(f"{role}:{text}" for role, text in lines)
    return best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest()


@pytest.mark.parametrize("size", range(5))
def test_all_short_conversations(size):
    kinds = [("system", "a.", False, False), ("user", "b.", False, False), ("assistant", "c", False, True), ("user", "d", False, True), ("other", "", True, False)]
    if size > 3:
        kinds = kinds[:3]
    for turns in product(kinds, repeat=size):
        repair = conversation_repair.Repair()
        for turn in turns:
            repair.add(*turn)
        assert repair.result() == plain_repair(turns), turns


def test_faults_of_a_conversation(spark):
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello."),
        (1, 1, "user", "Hello."),
        (1, 4, "assistant", "Good day"),
        (1, 5, "assistant", " \t"),
        (1, 6, "user", "Hello."),
        (2, None, "assistant", "Lost!\n"),
        (2, None, None, None),
        (None, 1, "user", "Nobody."),
    ]
    rows = {row.conv_id: row for row in repair_conversations(spark.createDataFrame(turns, COLUMNS).repartition(4)).collect()}
    assert len(rows) == 2
    one = rows[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 2, 1, 2)
    assert (one.cost, one.audit) == (10, "RRDDDD")
    text = "user:Be kind.\nassistant:Hello."
    assert one.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[2])[1:7] == (0, 1, 0, 0, 1, 4) and rows[2].audit == "DD"


def test_long_conversation_with_clashing_columns(spark):
    turns = spark.range(30_000).select(
        F.lit(7).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"),
        F.lit("x").alias("seen"),
        F.lit("y").alias("cost"),
    )
    row = repair_conversations(turns).first()
    assert row.cost == 0 and row.audit == "K" * 30_000


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], COLUMNS)).count() == 0
