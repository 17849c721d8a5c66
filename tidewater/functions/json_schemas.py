"""Narrow JSON schemas for the landed telemetry payloads.

Only the fields the operators read are declared, so ``from_json`` skips the
rest (annotations, details, host names) while parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pod listing: {"items": [pod, ...]}.
POD_LIST_SCHEMA = (
    "items array<struct<"
    "metadata: struct<name: string, labels: map<string, string>, creationTimestamp: string>, "
    "status: struct<phase: string, containerStatuses: array<struct<ready: boolean>>>>>")

APPLICATIONS_SCHEMA = "array<struct<id: string>>"

JOBS_SCHEMA = ("array<struct<jobId: int, status: string, numTasks: int, "
               "numCompletedTasks: int, stageIds: array<int>>>")

STAGES_SCHEMA = ("array<struct<stageId: int, attemptId: int, name: string, status: string, "
                 "numTasks: int, numCompleteTasks: int, inputBytes: bigint, outputBytes: bigint, "
                 "shuffleReadBytes: bigint, shuffleWriteBytes: bigint>>")

EXECUTORS_SCHEMA = ("array<struct<id: string, isActive: boolean, totalTasks: int, "
                    "activeTasks: int, completedTasks: int, totalShuffleRead: bigint, "
                    "totalShuffleWrite: bigint, totalInputBytes: bigint, totalOutputBytes: bigint, "
                    "memoryUsed: bigint, maxMemory: bigint>>")


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object; null unless the whole of ``text`` is one well-formed JSON object.

    A field of another type than declared is null, and leaves the others as they are.
    """
    # Read as the first entry of a list of two: text that is cut off breaks the list, and
    # text after the object changes its length.
    entries = F.from_json(F.concat(F.lit("["), text, F.lit(", null]")), f"array<struct<{schema}>>")
    return F.transform(F.array(entries), lambda found: F.when(F.size(found) == 2, found[0]))[0]


def parse_array(text: Column, schema: str) -> Column:
    """Parse a JSON array of objects; null unless the whole of ``text`` is one well-formed JSON array.

    ``schema`` is that of the array. An entry that is no object is null, and leaves the others
    as they are; so does a field of another type than declared.
    """
    entry = schema.removeprefix("array<").removesuffix(">")

    def whole(kind: str) -> Column:
        # As with objects: anything after the array changes the length of the list around it.
        lists = F.from_json(F.concat(F.lit("["), text, F.lit(", null]")), f"array<{kind}>")
        return F.transform(F.array(lists), lambda found: F.when(F.size(found) == 2, found[0]))[0]

    # One entry of another kind spoils the list for a reader of objects. Such lists are rare,
    # and only they are read again, entry by entry.
    each = F.transform(whole("array<string>"), lambda one: F.when(one.startswith("{"), F.from_json(one, entry)))
    return F.when(F.regexp_like(text, F.lit(r"^\s*\[")), F.coalesce(whole(schema), each))
