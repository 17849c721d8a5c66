"""Spark event logs: JSON listener events, one per line.

``parse_event_lines`` parses a table of (log_path, line_no, line) rows under an
explicit schema, and ``read_event_log_folder`` gives such rows for an event-log
folder by URI (local, HDFS or S3A). Only the fields the run-history operators use
are declared, so long property texts are skipped while parsing.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json_schemas import parse_object
from tidewater.functions.ordering import number_within

EVENT_SCHEMA = (
    "Event string, `App ID` string, `App Name` string, Timestamp bigint, "
    "`Job ID` int, `Submission Time` bigint, `Completion Time` bigint, `Stage IDs` array<int>, "
    "`Job Result` struct<Result: string>, `Stage ID` int, `Stage Attempt ID` int, `Executor ID` string, "
    "`Task End Reason` struct<Reason: string, `Class Name`: string>, "
    "`Task Info` struct<`Task ID`: bigint, `Executor ID`: string, `Launch Time`: bigint, "
    "`Finish Time`: bigint, Failed: boolean>, "
    "`Task Metrics` struct<`Executor Run Time`: bigint, `Input Metrics`: struct<`Bytes Read`: bigint>, "
    "`Output Metrics`: struct<`Bytes Written`: bigint>, "
    "`Shuffle Read Metrics`: struct<`Remote Bytes Read`: bigint, `Local Bytes Read`: bigint>, "
    "`Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>>, "
    "`Stage Info` struct<`Stage ID`: int, `Stage Attempt ID`: int, `Number of Tasks`: int, "
    "`Submission Time`: bigint, `Completion Time`: bigint, `Failure Reason`: string>")

IN_PROGRESS = ".inprogress"


def app_id_of(path: Column) -> Column:
    """Last path segment without a trailing '.inprogress'."""
    last = F.element_at(F.split(path, "/"), -1)
    return F.regexp_replace(last, r"\.inprogress$", "")


def finished_of(path: Column) -> Column:
    return ~path.endswith(IN_PROGRESS)


def has_event(line: Column, event: Column) -> Column:
    """Whether ``event``, read from a JSON object ``line`` as text, is a JSON string there.

    Only text that another JSON type could have left is looked up in the line again.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(line), "$.Event", "variant"))
    return F.when(F.regexp_like(event, F.lit(r"^([-0-9{\[]|true$|false$)")), kind == "STRING").otherwise(
        event.isNotNull())


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """(log_path, line_no, line) -> log_path, line_no, app_id, finished, ev, valid.

    ``valid`` is true when the line is a JSON object with a string ``Event``. Another
    field of an unexpected type is null in ``ev``, and the rest of the line counts.
    """
    return (lines.select("log_path", "line_no", "line", parse_object(F.col("line"), EVENT_SCHEMA).alias("ev"))
            .select("log_path", "line_no", "ev", app_id_of(F.col("log_path")).alias("app_id"),
                    finished_of(F.col("log_path")).alias("finished"),
                    has_event(F.col("line"), F.col("ev.Event")).alias("valid")))


def unpack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbered lines of Zstandard files (``file``, ``content``), as far as a live log is written."""
    for batch in batches:
        for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
            packed = zstandard.ZstdDecompressor().stream_reader(content.as_buffer(), read_across_frames=True)
            text = io.TextIOWrapper(packed, encoding="utf-8", errors="replace", newline="\n")
            for some in batched(enumerate(text), 10_000):
                numbers, lines = zip(*some)
                yield pa.RecordBatch.from_pydict({"file": [file] * len(some), "block": [0] * len(some), "row": numbers,
                                                  "line": [line.rstrip("\r\n") for line in lines]})


def read_event_log_folder(spark: SparkSession, uri: str) -> DataFrame:
    """The lines of every event log under ``uri``: ``log_path``, ``line_no`` (null), ``line`` and ``place``.

    Reads single and rolling logs, plain or compressed by Zstandard (Spark's default) or by
    a codec that Hadoop knows by its suffix; a compressed file that breaks off is read as far
    as it goes. All files of a rolling log have one ``log_path``; as with single logs, it ends
    in ``.inprogress`` while the application runs. Large plain files are read in blocks, side
    by side, so lines have no number yet, but ``place`` puts those of a log in order: number of
    the rolled file, start of the block, row.
    """
    def files(kind: str, names: str = "*") -> DataFrame:
        return (spark.read.format(kind).option("recursiveFileLookup", "true").option("pathGlobFilter", names)
                .option("ignoreCorruptFiles", "true").load(uri).withColumn("file", F.col("_metadata.file_path")))

    # The suffix of a compressed log that is still written hides its codec.
    live = r"\.zstd\.inprogress$"
    plain = files("text").select("file", F.col("_metadata.file_block_start").alias("block"),
                                 F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    packed = files("binaryFile", "*.zstd.inprogress").select("file", "content").mapInArrow(
        unpack_lines, "file string, block bigint, row bigint, line string")
    # A rolling log is a folder; an empty file in it says that the application still runs.
    # Scans skip empty files, so their names come from the listing, which may write
    # ``file:///`` where a scan has ``file:/``.
    marks = files("binaryFile", "appstatus_*.inprogress").inputFiles()
    running = spark.createDataFrame([(re.sub(":/+", ":/", mark.rsplit("/", 1)[0]), ".inprogress") for mark in marks],
                                    "run string, state string")
    folder = F.regexp_extract("file", r"^(.*/eventlog_v2_[^/]+)/[^/]+$", 1)
    single = F.regexp_replace("file", r"\.(zstd|zst|gz|bz2)(?=$|\.inprogress$)", "")
    rolling = F.concat(F.regexp_replace("folder", "/eventlog_v2_([^/]+)$", "/$1"), F.coalesce("state", F.lit("")))
    number = F.regexp_extract("file", r"/events_(\d+)_[^/]*$", 1).try_cast("int")
    return (plain.filter(~F.col("file").rlike(live)).union(packed).withColumn("folder", folder)
            .withColumn("run", F.regexp_replace("folder", ":/+", ":/")).join(running, "run", "left")
            .select(F.when(F.col("folder") == "", single).otherwise(rolling).alias("log_path"),
                    F.lit(None).cast("bigint").alias("line_no"), "line",
                    F.struct(number.alias("number"), "block", "row").alias("place")))


def is_text(line: Column, name: str, path: str) -> Column:
    """Whether the field ``name`` at the JSON ``path`` of ``line`` is text. Reading it as a
    string would accept a number too; the line is only parsed again where some such field has none."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(line), path, "variant"))
    return F.when(F.regexp_like(line, F.lit(rf'"{name}"\s*:\s*[^"\s]')), kind == "STRING").otherwise(F.lit(True))


def event_table(lines: DataFrame) -> DataFrame:
    """One typed row per readable line of logs read by ``read_event_log_folder``.

    ``app_id``, ``finished``, ``seq`` (the line's number in its whole log, unreadable lines
    counted), ``event``, and the job, stage attempt and executor that the event names. A field
    that is missing or of another type is null by itself.

    Lines are numbered block by block, after parsing, so neither long lines nor long logs
    gather in one task.
    """
    line = F.col("line")
    executor = F.coalesce(
        F.when(is_text(line, "Executor ID", '$["Executor ID"]'), F.col("ev.`Executor ID`")),
        F.when(is_text(line, "Executor ID", '$["Task Info"]["Executor ID"]'), F.col("ev.`Task Info`.`Executor ID`")))
    rows = (lines.withColumn("ev", parse_object(line, EVENT_SCHEMA)).select(
        "log_path", "place", has_event(line, F.col("ev.Event")).alias("valid"), F.col("ev.Event").alias("event"),
        F.col("ev.`Job ID`").alias("job_id"), F.coalesce("ev.`Stage ID`", "ev.`Stage Info`.`Stage ID`").alias("stage_id"),
        F.coalesce("ev.`Stage Attempt ID`", "ev.`Stage Info`.`Stage Attempt ID`").alias("attempt_id"),
        executor.alias("executor_id")))
    numbered = number_within(rows, ["log_path"], F.struct("place.number", "place.block"), [F.col("place")], "seq")
    return numbered.filter("valid").select(
        app_id_of(F.col("log_path")).alias("app_id"), finished_of(F.col("log_path")).alias("finished"), "seq",
        "event", "job_id", "stage_id", "attempt_id", "executor_id")
