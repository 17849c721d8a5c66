"""Polls followed one by one, with what is known of each scope in Spark's state store.

A change is a difference between one poll and the next, so a scope's polls have to be read
in order. They are prepared before that, in parallel: payloads are parsed, reduced to the
few fields that are compared, and handed over as short JSON lists. What is left for the one
task that follows a scope is comparing them.

Polls land in the order of their landing times, and a poll is late if one of its scope with
a higher number landed strictly earlier. More polls with the newest landing time can still
come. Polls of that time are therefore held back in the state: they count, but what follows
from them is given out as open, and once more for good when a later poll has landed. Results
then don't depend on how the input is cut into micro-batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: How long a vanished pod is still shown, in microseconds.
TOMBSTONE = 5_000_000
#: An executor that no poll has listed for so long is forgotten, in microseconds.
FORGET_AFTER = 7 * 86_400 * 1_000_000


class PodWalk:
    """Compares each pod listing of a scope with the one before and keeps the pods' state."""

    def __init__(self, memory: dict | None = None):
        memory = memory or {"seq": 0, "listed": {}, "gone": {}}
        self.seq, self.listed, self.gone = memory["seq"], memory["listed"], memory["gone"]

    def memory(self) -> dict:
        return {"seq": self.seq, "listed": self.listed, "gone": self.gone}

    def step(self, poll: dict) -> list[dict]:
        """The lifecycle events of one poll. A failed poll changes nothing."""
        if not poll["usable"]:
            return []
        pods = {pod["name"]: pod | {"last_seen_poll_id": poll["poll_id"]} for pod in json.loads(poll["items"] or "[]")}
        seen = [pod | {"cause": "phase"} for name, pod in pods.items()
                if pod["kind"] and (name not in self.listed or self.listed[name]["phase"] != pod["phase"])]
        missing = {name: pod for name, pod in self.listed.items() if name not in pods}
        lost = [pod | {"cause": "missing", "kind": "destroyed"} for pod in missing.values()
                if pod["role"] in ("driver", "executor")]
        until = poll["poll_us"] + TOMBSTONE
        gone = self.gone | {name: pod | {"phase": "removing", "until": until} for name, pod in missing.items()}
        self.gone = {name: pod for name, pod in gone.items() if name not in pods and pod["until"] >= poll["poll_us"]}
        self.listed = pods
        events = []
        for rank, group in enumerate((seen, lost)):
            for pod in sorted(group, key=lambda pod: (pod["pos"], pod["name"])):
                self.seq += 1
                events.append({**pod, "event_seq": self.seq, "poll_id": poll["poll_id"], "poll_us": poll["poll_us"],
                               "rank": rank, "then": 0})
        return events

    def state(self) -> list[dict]:
        """Every pod that is listed or was until a few seconds ago."""
        return [*self.listed.values(), *self.gone.values()]


class AppWalk:
    """Compares connection and stages of each API poll of a scope with those before."""

    def __init__(self, memory: dict | None = None):
        memory = memory or {"seq": 0, "connected": False, "stages": {}}
        self.seq, self.connected, self.stages = memory["seq"], memory["connected"], memory["stages"]

    def memory(self) -> dict:
        return {"seq": self.seq, "connected": self.connected, "stages": self.stages}

    def step(self, poll: dict) -> list[dict]:
        """Connection, shuffle and completion events of one poll, in this order."""
        found = []
        if poll["usable"] != self.connected:
            self.connected = poll["usable"]
            found.append({"type": "spark", "kind": "connect" if self.connected else "disconnect",
                          "rank": 0, "pos": -1, "then": 0})
        if poll["usable"] and poll["items"] is not None:
            stages: dict = {}
            for stage in json.loads(poll["items"]):
                stages.setdefault(f"{stage['app_id']}/{stage['stage_id']}/{stage['attempt_id']}", stage)
            for key, stage in stages.items():
                before = self.stages.get(key)
                if before and before["written"] == 0 and stage["written"] > 0:
                    found.append({**stage, "type": "shuffle", "rank": 1, "then": 0})
                if stage["status"] == "COMPLETE" and (not before or before["status"] != "COMPLETE"):
                    found.append({**stage, "type": "stage", "rank": 1, "then": 1})
            self.stages = stages
        found.sort(key=lambda event: (event["rank"], event["pos"], event["then"]))
        for event in found:
            self.seq += 1
            event |= {"event_seq": self.seq, "poll_id": poll["poll_id"], "poll_us": poll["poll_us"]}
        return found

    def state(self) -> list[dict]:
        return []


class CounterWalk:
    """Compares every executor's byte counters with its last ones."""

    NAMES = ("input", "output", "shuffle_write")

    def __init__(self, memory: dict | None = None):
        self.last = memory or {}

    def memory(self) -> dict:
        return self.last

    def step(self, poll: dict) -> list[dict]:
        """How far the counters of each executor rose, from 0 if it is new."""
        if not poll["usable"] or poll["items"] is None:
            return []
        rises = []
        for executor in json.loads(poll["items"]):
            key = f"{executor['app_id']}/{executor['executor_id']}"
            before = self.last.get(key, {})
            rises.append({"poll_id": poll["poll_id"], "app_id": executor["app_id"], "executor_id": executor["executor_id"],
                          **{f"{name}_delta": executor[name] - before.get(name, 0) for name in self.NAMES}})
            self.last[key] = {name: executor[name] for name in self.NAMES} | {"at": poll["poll_us"]}
        oldest = poll["poll_us"] - FORGET_AFTER
        self.last = {key: last for key, last in self.last.items() if last["at"] >= oldest}
        return rises

    def state(self) -> list[dict]:
        return []


def follow(walk_type: Callable, memory: dict | None, polls: list[dict]) -> tuple[dict, list[dict], list[dict], Any]:
    """New memory, settled and open events, and the walk as it stands, after ``polls`` of one scope.

    A poll counts once, and not at all if it is late.
    """
    memory = memory or {"highest": None, "reached": None, "held": [], "walk": None}
    highest, walk = memory["highest"], walk_type(memory["walk"])
    polls = sorted([*memory["held"], *polls], key=lambda poll: (poll["landed_us"], poll["poll_id"]))
    groups = [list(group) for _, group in groupby(polls, key=lambda poll: poll["landed_us"])]

    def read(group: list[dict]) -> Iterator[dict]:
        for _, copies in groupby(group, key=lambda poll: poll["poll_id"]):
            poll = next(copies)
            if highest is None or poll["poll_id"] > highest:
                yield poll

    settled, reached = [], memory["reached"]
    for group in groups[:-1]:
        for poll in read(group):
            settled += walk.step(poll)
            reached = poll["poll_us"]
        highest = max(group[-1]["poll_id"], group[-1]["poll_id"] if highest is None else highest)
    held = groups[-1] if groups else []
    memory = {"highest": highest, "reached": reached, "held": held, "walk": json.loads(json.dumps(walk.memory()))}
    return memory, settled, [event for poll in read(held) for event in walk.step(poll)], walk


def follow_feed(memory: dict | None, polls: list[dict]) -> tuple[dict, list[dict], list[dict]]:
    """New memory, released and waiting events of both kinds of polls of one scope.

    An event is released when both kinds have got as far as its time, so that none can come
    before it any more. While polls of one kind have not been seen, all events wait.
    """
    memory = memory or {"pods": None, "api": None, "waiting": []}
    waiting, still_open, reached = list(memory["waiting"]), [], []
    place = lambda event: (event["poll_us"], event["source"], event["poll_id"], event["event_seq"])
    for source, walk_type in (("pods", PodWalk), ("api", AppWalk)):
        own = [poll for poll in polls if poll["source"] == source]
        memory[source], settled, later, _ = follow(walk_type, memory[source], own)
        for events, into in ((settled, waiting), (later, still_open)):
            into += [event | {"source": int(source == "api"), "key": "/".join(
                str(event.get(part, "")) for part in ("poll_id", "rank", "pos", "then", "name"))} for event in events]
        reached.append(memory[source]["reached"])
    until = None if None in reached else min(reached)
    waiting.sort(key=place)
    released = [event for event in waiting if until is not None and event["poll_us"] <= until]
    memory["waiting"] = waiting[len(released):]
    return memory, released, sorted([*memory["waiting"], *still_open], key=place)


def walk_scopes(polls: DataFrame, read: Callable[[dict | None, list[dict]], tuple[dict, list[dict]]],
                schema: str) -> DataFrame:
    """A stream of what ``read`` finds in each scope's new ``polls``.

    ``read`` takes the scope's memory and its new polls, and returns the new memory and rows
    for ``schema``, where missing fields are null.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = [row for frame in frames for row in json.loads("[" + ",".join(frame["poll"]) + "]")]
        memory, found = read(json.loads(state.get[0]) if state.exists else None, rows)
        state.update((json.dumps(memory),))
        yield pd.DataFrame([{"scope": key[0]} | {name: row.get(name) for name in names[1:]} for row in found],
                           columns=names, dtype=object)

    return polls.groupBy("scope").applyInPandasWithState(
        update, schema, "memory string", "append", GroupStateTimeout.NoTimeout)
