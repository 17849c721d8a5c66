"""Repair of conversations whose turns don't alternate as they should.

A conversation may open with a system turn, then user and assistant take turns. Turns that
break this are deleted, given the other role, or completed by an inserted empty turn, at
the least total cost. The grammar's parser reads every turn in all these ways at once and
keeps the open readings as stacks with shared tails; of readings with equal stack tops only
the one with the least (cost, audit) goes on.

What a stretch of turns does to the parser depends only on the stack top before it. So
stretches are parsed side by side, long conversations too, and their results are put
together afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.ordering import join_null_safe
from tidewater.llm.frames import persisted

#: Turn numbers that are parsed together.
STRETCH = 512
#: The characters that count as white space.
BLANKS = " \t\n\v\f\r"
#: Cost of each edit, and of leaving a truncated turn in.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5

# Parser of: Talk = user assistant | system user assistant | Talk user assistant.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 3, (2, "a"): 6, (3, "a"): 4, (5, "u"): 7, (7, "a"): 8}
#: States that complete a Talk, with the number of stack entries that it replaces.
REDUCE = {6: 2, 4: 3, 8: 3}
TALK = 5
START, ACCEPT = 0, (0, TALK)
#: The stack below each state that a turn can leave on top.
STACKS = {0: (0, None)}
STACKS |= {state: (state, STACKS[0]) for state in (1, 2, 5)}
STACKS |= {3: (3, STACKS[1]), 7: (7, STACKS[5])}
#: States in which the assistant is next.
ANSWER_DUE = (2, 3, 7)


def shift(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role``, or none if the grammar has no such turn there."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (TALK, stack)
    return stack


def _add(tops: dict, stack: tuple | None, cost: int, audit: str) -> bool:
    """Let a reading in if no better one has its stack top."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
        return False
    tops[stack[0]] = (cost, audit, stack)
    return True


def _insert(tops: dict) -> None:
    """Add the readings in which turns are missing here."""
    waiting = list(tops.values())
    while waiting:
        cost, audit, stack = waiting.pop()
        for role in "ua":
            longer = shift(stack, role)
            if _add(tops, longer, cost + COSTS["I"], audit + "I"):
                waiting.append(tops[longer[0]])


@lru_cache(maxsize=20_000)
def parse(turns: str, top: int) -> list[tuple[int, int, str]]:
    """Stack top, cost and audit of the best readings of ``turns`` that begin with ``top``.

    Each turn is two characters: its role's initial, and its fault, if any (blank ``B``,
    duplicate ``D``, truncated ``T``).
    """
    tops = {top: (0, "", STACKS[top])}
    _insert(tops)
    for role, fault in zip(turns[::2], turns[1::2]):
        after: dict = {}
        for cost, audit, stack in tops.values():
            _add(after, stack, cost + COSTS["D"], audit + "D")
            if fault not in "BD":
                own = cost + (TRUNCATED_COST if fault == "T" else 0)
                _add(after, shift(stack, role), own, audit + "K")
                for other in "ua":
                    _add(after, shift(stack, other), own + COSTS["R"], audit + "R")
        _insert(after)
        tops = after
    return [(state, cost, audit) for state, (cost, audit, _) in tops.items()]


def best_path(stretches: Iterable[dict[str, list]]) -> tuple[int, list[tuple[int, str]]]:
    """Least cost of a whole conversation, and the stack top before and audit of each stretch."""
    best: dict = {START: (0, "", None)}
    for readings in stretches:
        after: dict = {}
        for top, (cost, tail, path) in best.items():
            for state, more, audit in readings[str(top)]:
                found = (cost + more, tail + audit)
                if state not in after or found < after[state][:2]:
                    after[state] = (*found, (path, top, audit))
        # What all readings begin with no longer decides between them.
        known = len(commonprefix([tail for _, tail, _ in after.values()]))
        best = {state: (cost, tail[known:], path) for state, (cost, tail, path) in after.items()}
    cost, _, path = min((best[state] for state in ACCEPT if state in best), key=lambda reading: reading[:2])
    steps = []
    while path:
        path, top, audit = path
        steps.append((top, audit))
    return cost, steps[::-1]


REPAIR = (T.StructType().add("illegal", "long").add("cost", "long").add("audit", "string")
          .add("tops", T.ArrayType(T.IntegerType())).add("parts", T.ArrayType(T.StringType())))
EDITED = (T.StructType().add("numbers", T.ArrayType(T.IntegerType())).add("roles", T.ArrayType(T.StringType())))


@lru_cache(maxsize=20_000)
def apply_edits(turns: str, top: int, audit: str) -> tuple[list[int], list[str | None]]:
    """The turns left after an ``audit``: number in the stretch from 1 (0: inserted) and new role, if any."""
    numbers, roles, number, answer = [], [], 0, top in ANSWER_DUE
    for edit in audit:
        number += edit != "I"
        if edit == "D":
            continue
        numbers.append(number if edit != "I" else 0)
        roles.append(None if edit == "K" else "assistant" if answer else "user")
        if edit != "K" or turns[2 * number - 2] != "s":
            answer = not answer
    return numbers, roles


@F.pandas_udf(T.StringType())
def parse_stretches(turns: pd.Series, opens: pd.Series) -> pd.Series:
    """Readings of each stretch as JSON, by the stack top before it."""
    read = lambda own, first: json.dumps({top: parse(own, top) for top in ([START] if first else STACKS)})
    return pd.Series([read(own, first) for own, first in zip(turns, opens)], dtype=object)


@F.pandas_udf(REPAIR)
def join_stretches(turns: pd.Series, readings: pd.Series) -> pd.DataFrame:
    """The cheapest repair of each conversation from the readings of its stretches."""
    rows = []
    for own, found in zip(turns, readings):
        cost, steps = best_path(map(json.loads, found))
        roles = "".join(part[::2] for part in own)
        legal = sum(pair in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        parts = [audit for _, audit in steps]
        rows.append((max(len(roles) - 1, 0) - legal, cost, "".join(parts), [top for top, _ in steps], parts))
    return pd.DataFrame(rows, columns=["illegal", "cost", "audit", "tops", "parts"])


@F.pandas_udf(EDITED)
def edited_turns(turns: pd.Series, tops: pd.Series, audits: pd.Series) -> pd.DataFrame:
    rows = [apply_edits(*own) for own in zip(turns, tops, audits)]
    return pd.DataFrame(rows, columns=["numbers", "roles"])


def _judged(rows: DataFrame) -> DataFrame:
    """Every turn with its stretch, its number there and its two characters for the parser."""
    rows = (rows.withColumn("digest", F.sha2("text", 256))
            .withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 62))))
    key = ["conv_id", "role", "digest"]
    again = (rows.groupBy(*key).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    # Equal rows of one turn stand next to each other in this order.
    order = Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "role", "text")
    before = F.lag(F.struct("turn", "role", "digest")).over(order)
    content = F.rtrim("text", F.lit(BLANKS))
    repeated = F.col("first").isNotNull() & (~F.col("first.turn").eqNullSafe(F.col("turn")) | F.col("repeats"))
    fault = (F.when(content == "", "B").when(repeated, "D")
             .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "T").otherwise("-"))
    initial = F.left("role", F.lit(1))
    return (join_null_safe(rows, again, key, "left")
            .withColumn("number", F.row_number().over(order))
            .withColumn("repeats", before.eqNullSafe(F.struct("turn", "role", "digest")))
            .withColumn("new_turn", F.col("turn").isNotNull() & ~F.lag("turn").over(order).eqNullSafe(F.col("turn")))
            .select("conv_id", "stretch", "number", "turn", "new_turn", "role", "text",
                    F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault).alias("code")))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The repaired turns and a report on every conversation.

    ``turns`` has ``id_col``, ``turn`` (an integer), ``role`` and ``text``; other columns are
    not read. A null role or text counts as one space, a turn without number comes first,
    and turns with equal numbers are ordered by role and text. Turns of one conversation
    whose numbers lie within ``STRETCH`` of each other are parsed in one task.

    Repaired turns have ``id_col``, ``place`` (from 0, without gaps), ``role`` and ``text``.
    The report has ``id_col``; ``gaps``, the turn numbers missing between the first and the
    last; ``blank``, ``duplicate`` and ``truncated``, the turns with each as their first fault;
    ``illegal``, the neighbours whose roles may not follow each other; ``cost``; and ``audit``,
    the initials of the edits (keep, rerole, delete, insert) in order. Of equally cheap
    repairs, the one with the least audit is taken. Blank and duplicate turns always go.
    """
    rows = turns.select(turns[id_col].alias("conv_id"), turns["turn"].cast("long").alias("turn"),
                        *[F.coalesce(turns[name], F.lit(" ")).alias(name) for name in ("role", "text")])
    judged = persisted(_judged(rows))
    in_order = F.array_sort(F.collect_list(F.struct("number", "code")))
    stretches = judged.groupBy("conv_id", "stretch").agg(
        F.array_join(F.transform(in_order, lambda row: row["code"]), "").alias("codes"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if("new_turn").alias("numbers"),
        *[F.count_if(F.right("code", F.lit(1)) == fault[0].upper()).alias(fault)
          for fault in ("blank", "duplicate", "truncated")])
    opens = F.col("stretch") == F.min("stretch").over(Window.partitionBy("conv_id"))
    parsed = stretches.withColumn("opens", opens).withColumn("readings", parse_stretches("codes", "opens"))
    sums = ("blank", "duplicate", "truncated")
    whole = (parsed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("stretch", "codes", "readings"))).alias("s"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in sums])
        .withColumn("repair", join_stretches("s.codes", "s.readings")))
    whole = persisted(whole.select("conv_id", "gaps", *sums, "repair.*", F.col("s.stretch").alias("stretches"),
                                   F.col("s.codes").alias("codes")))
    left_over = F.transform("parts", lambda part: F.length(F.translate(part, "D", "")))
    scripts = (whole.select("conv_id", F.posexplode(F.arrays_zip("stretches", "codes", "tops", "parts")).alias("k", "s"),
                            left_over.alias("sizes"))
               .select("conv_id", F.col("s.stretches").alias("stretch"),
                       F.aggregate(F.slice("sizes", F.lit(1), F.col("k")), F.lit(0).cast("long"), lambda a, b: a + b)
                       .alias("start"), edited_turns("s.codes", "s.tops", "s.parts").alias("e")))
    edits = (scripts.select("conv_id", "stretch", "start", F.posexplode(F.arrays_zip("e.numbers", "e.roles")).alias("k", "e"))
             .select("conv_id", "stretch", F.col("e.numbers").alias("number"), (F.col("start") + F.col("k")).alias("place"),
                     F.col("e.roles").alias("new_role")))
    repaired = join_null_safe(edits, judged.select("conv_id", "stretch", "number", "role", "text"),
                              ["conv_id", "stretch", "number"], "left").select(
        F.col("conv_id").alias(id_col), "place", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return repaired, whole.select(F.col("conv_id").alias(id_col), "gaps", *sums, "illegal", "cost", "audit")
