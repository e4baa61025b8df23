"""Repair of conversations against a model that tries edits one by one, on chat turns made up for the tests."""

import random
from collections import defaultdict

import pytest

from rentalmart.llm import turns
from turn_model import repair

SCHEMA = "conv_id long, turn long, role string, text string, place int, rows string, state int, audit string"
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None]
TEXTS = ["Yes.", "No!", "Why? ", "cut", "cut off,", "", " \t\n", None, "Möwe。", "\x1f"]


def _table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", 2, "y") for row in rows], SCHEMA)


def _compare(spark, rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    report, repaired = turns.repair_conversations(_table(spark, rows))
    digests = dict(turns.conversation_digests(repaired).collect())
    found = {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id)) for r in report.collect()}
    assert found.keys() == conversations.keys()
    for conv_id, own in conversations.items():
        wanted = repair(own)
        assert found[conv_id][:-1] == wanted[:-1]
        assert found[conv_id][-1] == (wanted[-1] if set(wanted[6]) - {"D"} else None)
    return repaired


@pytest.mark.parametrize("block_rows", [3, 256])
def test_repairs_equal_the_model(spark, monkeypatch, block_rows):
    monkeypatch.setattr(turns, "BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    rows = []
    for conv_id in range(80):
        for turn in range(rng.randint(1, 12)):
            text = rng.choice(TEXTS) if rng.random() < 0.5 else f"word{rng.randint(0, 30)}."
            row = (conv_id, rng.choice([turn, turn, turn, turn + 1, None]), rng.choice(ROLES), text)
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    _compare(spark, rows)


def test_one_long_conversation(spark):
    rng = random.Random(9)
    rows = [(7, turn, rng.choice(ROLES[:5]), rng.choice([f"t{turn}.", "again.", "", "cut"])) for turn in range(1500)]
    repaired = sorted(_compare(spark, rows + [(8, 0, "user", "a.")]).filter("conv_id = 7").collect(), key=lambda r: r.position)
    assert [r.position for r in repaired] == list(range(len(repaired)))
    start = repaired[0].role == "system"
    assert {r.role for r in repaired[start::2]} == {"user"} and {r.role for r in repaired[start + 1::2]} == {"assistant"}


def test_no_rows(spark):
    for rows in ([], [(None, 1, "user", "a.")]):
        report, repaired = turns.repair_conversations(_table(spark, rows))
        assert report.collect() == repaired.collect() == turns.conversation_digests(repaired).collect() == []


def test_a_tie_goes_to_the_edits_that_sort_first():
    assert turns.cheapest_edits("auua") == (4, "IKKIKK")  # RRKK costs as much
    assert turns.cheapest_edits("ua") == (0, "KK") and turns.cheapest_edits("") == (0, "")
