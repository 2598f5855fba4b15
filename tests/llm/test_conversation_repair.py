"""Cheapest repairs against trying every edit. All turns are made up for the tests."""

import hashlib
from itertools import product

import pytest

from ecospark.llm.conversation_repair import CUT, GONE, cheapest_edits, repair_report, repaired_turns

ROLE_BYTES = {"s": 1, "u": 2, "a": 3, "o": 0}


def try_everything(rows):
    """(cost, edits) over all edits with at most two inserted turns in a place."""
    ways = {("", 0, "")}
    for row in [*rows, None]:
        with_inserts = set()
        for roles, cost, edits in ways:
            for inserted in ("", "u", "a", "ua", "au"):
                with_inserts.add((roles + inserted, cost + 3 * len(inserted), edits + "I" * len(inserted)))
        ways = with_inserts
        if row is not None:
            role, cut, gone = row
            ways = {way for roles, cost, edits in ways for way in [(roles, cost + 4, edits + "D")] + ([] if gone else [
                (roles + role, cost + 3 * cut, edits + "K"), (roles + "u", cost + 3 + 3 * cut, edits + "R"),
                (roles + "a", cost + 3 + 3 * cut, edits + "R")])}

    def legal(roles):
        pairs = roles[1:] if roles[:1] == "s" else roles
        return pairs == "ua" * (len(pairs) // 2) and (pairs or not roles)
    return min((cost, edits) for roles, cost, edits in ways if legal(roles))


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_edits_are_cheapest_and_least(length):
    kinds = [(role, cut, False) for role in "suao" for cut in (False, True)] + [("u", False, True)]
    for rows in product(kinds, repeat=length):
        code = bytes(GONE if gone else ROLE_BYTES[role] | CUT * cut for role, cut, gone in rows)
        assert cheapest_edits(code) == try_everything(rows)


def test_long_conversations_take_linear_time():
    assert cheapest_edits(bytes([1] + [2, 3] * 100_000)) == (0, "K" * 200_001)
    cost, edits = cheapest_edits(bytes([2] * 20_000))
    assert cost == 3 * 10_000 and len(edits) == 20_000


def report_of(spark, rows, expected=()):
    turns = spark.createDataFrame([(*r, None, "x") for r in rows], "conv_id long, turn long, role string, text string, digest string, cost string")
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(i,) for i in expected], "conv_id long")
    return turns, {r.conv_id: r for r in repair_report(turns, ids).collect()}


def test_faults_edits_and_digest(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 4, "assistant", "Hi!"),
            (1, 5, "user", " \n"), (1, 6, "user", "And then"), (2, 3, None, None), (3, None, "user", "No turn."),
            (3, 7, "assistant", "Fine. "), (3, 7, "assistant", "Fine. "), (None, 0, "assistant", "Nobody asked.")]
    turns, got = report_of(spark, rows, expected=[8])
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (1, 1, 1, 1, 2, 12, "KKKDDD")
    lines = "system:Be kind.\nuser:Hello.\nassistant:Hi!"
    assert one.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert (got[2].blank, got[2].audit, got[2].cost) == (1, "D", 4)
    assert (got[3].gaps, got[3].duplicate, got[3].audit) == (0, 1, "KKD")
    assert (got[None].audit, got[None].cost) == ("IK", 3)
    assert tuple(got[8])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    repaired = sorted((r.conv_id or 0, r.turn, r.role, r.text) for r in repaired_turns(turns).collect())
    assert repaired == [(0, 0, "user", ""), (0, 1, "assistant", "Nobody asked."), (1, 0, "system", "Be kind."),
                        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (3, 0, "user", "No turn."), (3, 1, "assistant", "Fine. ")]


def test_one_long_conversation_and_none(spark):
    rows = [(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}." + " word" * (i % 50 == 0) * 20_000 + ".") for i in range(3000)]
    _, got = report_of(spark, rows)
    assert got[5].audit == "K" * 3000 and got[5].cost == 0
    lines = "\n".join(f"{role}:{text}" for _, _, role, text in rows)
    assert got[5].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert report_of(spark, [])[1] == {}
