"""Connection, shuffle-onset and stage-completion events from Spark API polls.

Distinct API polls of a scope are numbered in poll order; "observations" are
the connected polls whose stage list parsed, numbered separately. Comparing
with the previous poll or observation is an equi-join on ``seq - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.ordering import join_null_safe, number_by_id, number_within, shuffled, with_previous
from tidewater.operators import snapshots as snap

STAGE_KEY = ["app_id", "stage_id", "attempt_id"]
CONNECT_MESSAGE = "[OK] Connected to Spark Driver API"
DISCONNECT_MESSAGE = "[DISCONNECT] Spark Driver disconnected"


def connection_events(parsed_api: DataFrame) -> DataFrame:
    """One row per poll whose connected flag differs from the previous poll's (start: disconnected)."""
    polls = number_by_id(parsed_api.select("scope", "poll_id", "poll_ts", "connected", "app_id"),
                         ["scope"], "poll_id")
    cur = with_previous(polls, ["scope"], "seq", ["connected"])
    changed = cur.filter(F.col("connected") != F.coalesce(F.col("prev_connected"), F.lit(False)))
    return changed.select(
        "scope", "poll_id", "poll_ts",
        F.when(F.col("connected"), F.lit("connect")).otherwise(F.lit("disconnect")).alias("kind"),
        F.when(F.col("connected"), F.col("app_id")).alias("app_id"),
        F.when(F.col("connected"), F.lit(CONNECT_MESSAGE))
        .otherwise(F.lit(DISCONNECT_MESSAGE)).alias("message"))


def stage_observations(parsed_api: DataFrame) -> DataFrame:
    """Stage entries of connected polls with a parsed stage list, with the observation number.

    A stage attempt listed twice in one poll keeps its first position.
    """
    obs = number_by_id(parsed_api.filter(F.col("connected") & F.col("stages").isNotNull())
                       .select("scope", "poll_id"), ["scope"], "poll_id", out="obs_seq")
    entries = snap.stage_entries(parsed_api)
    first = (entries.groupBy("poll_id", *STAGE_KEY)
             .agg(F.min_by(F.struct(*[c for c in entries.columns if c not in ("poll_id", *STAGE_KEY)]),
                           "pos").alias("e"))
             .select("poll_id", *STAGE_KEY, "e.*"))
    return first.join(shuffled(obs.drop("scope")), "poll_id")


def _with_previous_observation(obs: DataFrame) -> DataFrame:
    prev = obs.select("scope", *STAGE_KEY, (F.col("obs_seq") + 1).alias("obs_seq"),
                      F.lit(True).alias("held_before"),
                      F.col("status").alias("prev_status"),
                      F.col("shuffle_write_bytes").alias("prev_shuffle_write_bytes"))
    return join_null_safe(obs, shuffled(prev), ["scope", *STAGE_KEY, "obs_seq"], "left")


EVENT_COLUMNS = ["scope", "poll_id", "poll_ts", "app_id", "stage_id", "attempt_id", "pos", "message"]


def shuffle_message(stage_id: Column) -> Column:
    return F.format_string("[SHUFFLE] Stage %d triggered — data exchange between executors", stage_id)


def completion_message(stage_id: Column, name: Column) -> Column:
    return F.format_string("[OK] Stage %d completed (%s)", stage_id,
                           F.coalesce(name, F.format_string("Stage %d", stage_id)))


def stage_events(obs: DataFrame) -> DataFrame:
    """Shuffle-onset and completion events from one join with the previous observation.

    ``kind`` is 'shuffle' for a stage attempt held in the previous
    observation with 0 shuffle bytes that now has more, and 'stage' for one
    COMPLETE now and absent or not COMPLETE in the previous observation.
    """
    cur = _with_previous_observation(obs)
    onset = (F.col("held_before").isNotNull() & (F.col("prev_shuffle_write_bytes") == 0)
             & (F.col("shuffle_write_bytes") > 0))
    done = (F.col("status") == "COMPLETE") & (
        F.col("held_before").isNull() | (F.col("prev_status") != "COMPLETE"))
    kinds = F.array_compact(F.array(
        F.when(onset, F.struct(F.lit("shuffle").alias("kind"),
                               shuffle_message(F.col("stage_id")).alias("message"))),
        F.when(done, F.struct(F.lit("stage").alias("kind"),
                              completion_message(F.col("stage_id"), F.col("raw_name")).alias("message")))))
    return (cur.filter(onset | done).select(*EVENT_COLUMNS[:-1], F.explode(kinds).alias("e"))
            .select(*EVENT_COLUMNS[:-1], F.col("e.kind").alias("kind"), F.col("e.message").alias("message")))


def shuffle_onset_events(obs: DataFrame) -> DataFrame:
    """A stage attempt held in the previous observation with 0 shuffle bytes now has more."""
    return stage_events(obs).filter(F.col("kind") == "shuffle").select(*EVENT_COLUMNS)


def stage_completion_events(obs: DataFrame) -> DataFrame:
    """A stage attempt COMPLETE now and absent or not COMPLETE in the previous observation."""
    return stage_events(obs).filter(F.col("kind") == "stage").select(*EVENT_COLUMNS)


def app_events(parsed_api: DataFrame) -> DataFrame:
    """Connection ('spark'), shuffle ('shuffle') and completion ('stage') events, numbered per scope.

    Within a poll: the connection event, then stage events by position, a
    shuffle event before a completion of the same stage.
    """
    return number_within(app_event_rows(parsed_api), ["scope"],
                         F.floor(F.col("poll_id") / F.lit(1 << 16)),
                         [F.col("poll_id"), F.col("_r1"), F.col("pos"), F.col("_r2")],
                         out="event_seq")


def app_event_rows(parsed_api: DataFrame) -> DataFrame:
    """The API events with their in-poll ordering keys (``_r1``, ``pos``, ``_r2``), unnumbered."""
    obs = stage_observations(parsed_api)
    conn = connection_events(parsed_api).select(
        "scope", "poll_id", "poll_ts", F.lit("spark").alias("type"), "message",
        F.lit(0).alias("_r1"), F.lit(-1).alias("pos"), F.lit(0).alias("_r2"))
    staged = stage_events(obs).select(
        "scope", "poll_id", "poll_ts", F.col("kind").alias("type"), "message",
        F.lit(1).alias("_r1"), "pos", F.when(F.col("kind") == "shuffle", 0).otherwise(1).alias("_r2"))
    return conn.unionByName(staged)


APP_EVENT_COLUMNS = ["scope", "event_seq", "poll_id", "poll_ts", "type", "message"]


def stage_timelines(stages: DataFrame) -> DataFrame:
    """Per stage attempt: first seen, first active, completed, last status, peaks."""
    return stages.groupBy("scope", *STAGE_KEY).agg(
        F.min("poll_ts").alias("first_seen"),
        F.min(F.when(F.col("status") == "ACTIVE", F.col("poll_ts"))).alias("first_active"),
        F.min(F.when(F.col("status") == "COMPLETE", F.col("poll_ts"))).alias("completed"),
        F.max_by("status", F.struct("poll_id", "pos")).alias("last_status"),
        F.count_distinct("poll_id").alias("observations"),
        F.max_by("num_tasks", F.struct("poll_id", "pos")).alias("num_tasks"),
        F.max("shuffle_write_bytes").alias("max_shuffle_write_bytes"),
        F.max("input_bytes").alias("max_input_bytes"))
