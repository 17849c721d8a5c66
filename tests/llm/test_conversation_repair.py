"""Conversations, made up for the tests, repaired by the parser and by a shortest-path search."""

import heapq
import random

import pytest

from tidewater.llm import conversation_repair
from tidewater.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, number int, place string"
BLANKS = " \t\n\v\f\r"
#: What follows which turn: nothing yet, system, user, assistant.
NEXT = {("0", "s"): "s", ("0", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def faults(rows):
    found, seen = "", set()
    for _, role, text in rows:
        content = text.strip(BLANKS)
        found += "B" if not content else "D" if (role, text) in seen else "T" if content[-1] not in ".!?" else "-"
        seen.add((role, text))
    return found


def search(rows):
    """Cost, audit and repaired turns of the cheapest repair, by trying the cheapest partial ones first."""
    marks = faults(rows)
    heap, done = [(0, "", 0, "0", ())], set()
    while True:
        cost, audit, k, state, kept = heapq.heappop(heap)
        if k == len(rows) and state in "0a":
            return cost, audit, list(kept)
        if (k, state) in done:
            continue
        done.add((k, state))
        steps = [(5, "I", 0, name, "") for name in ("user", "assistant")]
        if k < len(rows):
            _, role, text = rows[k]
            heapq.heappush(heap, (cost + 2, audit + "D", k + 1, state, kept))
            if marks[k] not in "BD":
                late = 5 * (marks[k] == "T")
                steps += [(late, "K", 1, role, text)] + [(late + 1, "R", 1, name, text) for name in ("user", "assistant")]
        for more, edit, read, role, text in steps:
            if (state, role[:1]) in NEXT:
                heapq.heappush(heap, (cost + more, audit + edit, k + read, NEXT[state, role[:1]], kept + ((role, text),)))


def conversations():
    rng = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Right. ", "x", None]
    rows = [(conv, None if rng.random() < 0.05 else turn, rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
             f"{turn} {rng.choice('.!?')}" if rng.random() < 0.5 else rng.choice(texts))
            for conv in range(60) for turn in range(rng.randrange(1, 12))]
    return rows + rows[:9] + [(99, 7 * k, ("user", "assistant")[k % 3 % 2], f"Turn {k % 40}.") for k in range(150)]


@pytest.mark.parametrize("stretch", [4, 512])
def test_repair_is_the_cheapest(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rows = conversations()
    repaired, report = repair_conversations(spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA))
    left, reports = {}, {row.conv_id: row for row in report.collect()}
    for row in sorted(repaired.collect(), key=lambda row: row.place):
        left.setdefault(row.conv_id, []).append((row.place, row.role, row.text))
    assert set(reports) == {row[0] for row in rows}
    for conv, own in reports.items():
        turns = sorted(((turn, role or " ", " " if text is None else text) for c, turn, role, text in rows if c == conv),
                       key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
        cost, audit, kept = search(turns)
        assert (own.cost, own.audit) == (cost, audit)
        assert left.get(conv, []) == [(k, *turn) for k, turn in enumerate(kept)]
        marks = faults(turns)
        assert (own.blank, own.duplicate, own.truncated) == tuple(map(marks.count, "BDT"))
        numbers = [turn for turn, _, _ in turns if turn is not None]
        assert own.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        roles = "".join(role[0] for _, role, _ in turns)
        assert own.illegal == sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


def test_no_conversations(spark):
    repaired, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == 0
