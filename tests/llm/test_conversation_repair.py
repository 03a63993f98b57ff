"""Repairs against a plain search over all edits, on made-up conversations."""

import random
from functools import cache

import pytest

from dimweave.llm import conversation_repair as repair

GOOD = ".!?"
SPACE = " \t\n\x0b\f\r"


def plain_repair(rows):
    """The cheapest edits of ``(role, text)`` rows, least first, by trying all of them."""
    faults, seen = [], set()
    for role, text in rows:
        if not text.strip(SPACE):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text.rstrip(SPACE)[-1] in GOOD else "truncated")
        seen.add((role, text))

    def fits(roles, letter):
        return letter == ("a" if roles == "u" else "u") or (letter == "s" and roles == "")

    @cache
    def best(at, last, inserted):
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def add(cost, letter, row, rest):
            found.append((cost + rest[0], letter + rest[1], (*row, *rest[2])))

        then = "assistant" if last == "u" else "user"
        if inserted < 3:
            add(3, "I", [(then, "")], best(at, then[0], inserted + 1))
        if at < len(rows):
            add(4, "D", [], best(at + 1, last, 0))
            if faults[at] in ("", "truncated"):
                (role, text), extra = rows[at], 3 if faults[at] else 0
                add(3 + extra, "R", [(then, text)], best(at + 1, then[0], 0))
                if role and fits(last, role[0]):
                    add(extra, "K", [(role, text)], best(at + 1, role[0], 0))
        return min(found) if found else (10**9, "", ())

    cost, audit, made = best(0, "", 0)
    return [faults.count(kind) for kind in ("blank", "duplicate", "truncated")], cost, audit, list(made)


def made_up(draw):
    texts = ["Yes.", "No!", "Why", " ", "", "Well? ", "Go.\n"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Turn {draw.random()}.") for _ in range(draw.randint(1, 11))]


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(4)
    chats = {k: made_up(draw) for k in range(400)}
    chats[None] = made_up(draw)
    rows = [(k, turn, role, text, "x") for k, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    reports = repair.repair_reports(frame)
    got = {row.conv_id: row for row in reports.collect()}
    made = {}
    for row in repair.repaired_rows(frame, reports).collect():
        made.setdefault(row.conv_id, []).append((row.role, row.text))
    assert got.keys() == chats.keys()
    for key, chat in chats.items():
        counts, cost, audit, wanted = plain_repair(chat)
        row = got[key]
        assert [row.blank, row.duplicate, row.truncated] == counts
        assert (row.cost, row.audit, made.get(key, [])) == (cost, audit, wanted)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(chat, chat[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row.gaps == 0


@pytest.mark.parametrize(
    "turns, gaps", [([None, None], 0), ([None, 3, 3, 7], 3), ([1, 2, 9], 6), ([5], 0)]
)
def test_gaps_between_turns(spark, turns, gaps):
    rows = [(1, turn, "user", f"{k}.") for k, turn in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert repair.repair_reports(frame).first().gaps == gaps


def test_a_long_conversation_and_none(spark):
    rows = [(k // 30_000, k, None if k % 2 else "user", f"{k}.") for k in range(60_000)]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    reports = repair.repair_reports(frame).orderBy("conv_id").collect()
    assert [(row.cost, row.audit) for row in reports] == [(45_000, "KR" * 15_000)] * 2
    empty = frame.limit(0)
    reports = repair.repair_reports(empty)
    assert reports.count() == 0 and repair.repaired_rows(empty, reports).count() == 0
