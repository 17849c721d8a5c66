"""Pod lifecycle from successive pod listings.

Successful polls of a scope are numbered 1, 2, ... in poll order (``seq``,
see ``tidewater.functions.ordering``); a failed poll changes nothing. Every
"what changed since the previous listing" question is then an equi-join on
``(scope, name, seq - 1)`` or ``seq + 1`` -- spread by the whole key, so a
busy scope or a long-lived pod never lands in a single task.

Input for most operators is ``listings``: one row per (scope, seq, name) with
poll_id, poll_ts, pos, phase, role, ready, created and labels. When a name is
listed twice in one poll, the later position wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.ordering import join_null_safe, number_by_id, number_within, shuffled
from tidewater.operators import snapshots as snap

TOMBSTONE_SECONDS = 5
DRIVER_ROLES = ("driver", "executor")


def numbered_polls(pod_polls: DataFrame) -> DataFrame:
    """Successful pod polls with their per-scope number: scope, poll_id, poll_ts, seq."""
    return number_by_id(snap.successful_pod_polls(pod_polls), ["scope"], "poll_id")


def listings(pod_polls: DataFrame, polls: DataFrame | None = None) -> DataFrame:
    """One row per pod name per successful poll (the later position wins), with ``seq``."""
    polls = numbered_polls(pod_polls) if polls is None else polls
    pods = snap.with_roles(snap.pod_items(pod_polls))
    last = (pods.groupBy("scope", "poll_id", "name")
            .agg(F.max_by(F.struct("pos", "phase", "role", "ready", "created", "labels"),
                          "pos").alias("p"))
            .select("scope", "poll_id", "name", "p.*"))
    return last.join(shuffled(polls), ["scope", "poll_id"])


def _previous(lst: DataFrame, *cols: str) -> DataFrame:
    return lst.select("scope", "name", (F.col("seq") + 1).alias("seq"),
                      F.lit(True).alias("was_listed"),
                      *[F.col(c).alias("prev_" + c) for c in cols])


def _role_word(role: Column) -> Column:
    return F.when(role == "driver", F.lit("Driver")).otherwise(F.lit("Executor"))


def phase_kind(phase: Column, role: Column) -> Column:
    """Event kind for a newly seen phase, or null when it is not reported."""
    spark_pod = role.isin(*DRIVER_ROLES)
    return (F.when(phase == "Failed", F.lit("failed"))
            .when(spark_pod & (phase == "Pending"), F.lit("creating"))
            .when(spark_pod & (phase == "Running"), F.lit("started"))
            .when((role == "driver") & (phase == "Succeeded"), F.lit("completed"))
            .when((role == "executor") & (phase == "Succeeded"), F.lit("destroyed")))


def phase_message(kind: Column, role: Column, name: Column) -> Column:
    word = _role_word(role)
    return (F.when(kind == "creating", F.format_string("[PENDING] %s Pod [%s] creating...", word, name))
            .when((kind == "started") & (role == "driver"),
                  F.format_string("[DRIVER] Driver Pod [%s] started", name))
            .when(kind == "started", F.format_string("[EXECUTOR] Executor Pod [%s] started", name))
            .when(kind == "completed", F.format_string("[OK] Driver Pod [%s] completed", name))
            .when(kind == "destroyed", F.format_string("[OK] Executor Pod [%s] destroyed", name))
            .when(kind == "failed", F.format_string("[ERROR] Pod [%s] failed", name)))


def absence_message(role: Column, name: Column) -> Column:
    return F.format_string("[OK] %s Pod [%s] destroyed", _role_word(role), name)


def pod_phase_events(lst: DataFrame) -> DataFrame:
    """A pod fires when it was not listed at the previous successful poll or had another phase."""
    joined = lst.join(shuffled(_previous(lst, "phase")), ["scope", "name", "seq"], "left")
    fires = F.col("was_listed").isNull() | (F.col("prev_phase") != F.col("phase"))
    kind = phase_kind(F.col("phase"), F.col("role"))
    return (joined.filter(fires).withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("scope", "poll_id", "poll_ts", "pos", "name", "role", "phase", "kind",
                    phase_message(F.col("kind"), F.col("role"), F.col("name")).alias("message"),
                    "seq"))


def pod_deletions(lst: DataFrame, polls: DataFrame) -> DataFrame:
    """Pods listed at successful poll p and missing from the next successful poll q."""
    nxt = polls.select("scope", (F.col("seq") - 1).alias("seq"),
                       F.col("poll_id").alias("q_poll_id"), F.col("poll_ts").alias("q_poll_ts"))
    listed_next = lst.select("scope", "name", (F.col("seq") - 1).alias("seq"))
    gone = (lst.join(shuffled(nxt), ["scope", "seq"])
            .join(shuffled(listed_next), ["scope", "name", "seq"], "left_anti"))
    event = F.when(F.col("role").isin(*DRIVER_ROLES), F.lit("destroyed"))
    message = F.when(F.col("role").isin(*DRIVER_ROLES), absence_message(F.col("role"), F.col("name")))
    return gone.select(
        "scope", F.col("q_poll_id").alias("poll_id"), F.col("q_poll_ts").alias("poll_ts"), "name",
        F.col("poll_id").alias("prev_poll_id"), F.col("pos").alias("prev_pos"), "role",
        F.col("phase").alias("last_phase"), event.alias("event"), message.alias("message"),
        (F.col("seq") + 1).alias("seq"))


def lifecycle_events(lst: DataFrame, polls: DataFrame) -> DataFrame:
    """Phase events and destroyed-by-absence events, numbered per scope (``event_seq``)."""
    events = lifecycle_event_rows(lst, polls)
    numbered = number_within(
        events, ["scope"], F.floor(F.col("seq") / F.lit(1 << 14)),
        [F.col("seq"), F.col("_cause_rank"), F.col("pos"), F.col("name")], out="event_seq")
    return numbered.select("scope", "event_seq", "poll_id", "poll_ts", "name", "role", "kind",
                           "cause", "message", "pos", "_cause_rank", "seq")


def lifecycle_event_rows(lst: DataFrame, polls: DataFrame) -> DataFrame:
    """Phase events and destroyed-by-absence events with their ordering keys, unnumbered.

    One full outer join of each listing with the same pod's listing at the
    previous successful poll gives both kinds: a listing without (or with a
    different) previous phase is a phase event; a previous listing without a
    current one is an absence at that poll. Order: poll time, then phase
    events before absences, then the position in the poll (the previous
    poll's for absences), then name.
    """
    cur = lst.select("scope", "name", "seq", "poll_id", "poll_ts", "pos", "phase", "role")
    prev = lst.select("scope", "name", (F.col("seq") + 1).alias("seq"), F.col("pos").alias("prev_pos"),
                      F.col("phase").alias("prev_phase"), F.col("role").alias("prev_role"))
    both = cur.join(shuffled(prev), ["scope", "name", "seq"], "full")
    at = polls.select("scope", "seq", F.col("poll_id").alias("at_poll_id"),
                      F.col("poll_ts").alias("at_poll_ts"))
    both = both.join(shuffled(at), ["scope", "seq"], "left")
    listed = F.col("poll_id").isNotNull()
    kind = phase_kind(F.col("phase"), F.col("role"))
    phase = (both.filter(listed & (F.col("prev_phase").isNull() | (F.col("prev_phase") != F.col("phase"))))
             .withColumn("kind", kind).filter(F.col("kind").isNotNull())
             .select("scope", "poll_id", "poll_ts", "name", "role", "kind", F.lit("phase").alias("cause"),
                     phase_message(F.col("kind"), F.col("role"), F.col("name")).alias("message"),
                     "pos", "seq", F.lit(0).alias("_cause_rank")))
    gone = (both.filter(~listed & F.col("at_poll_id").isNotNull()
                        & F.col("prev_role").isin(*DRIVER_ROLES))
            .select("scope", F.col("at_poll_id").alias("poll_id"), F.col("at_poll_ts").alias("poll_ts"),
                    "name", F.col("prev_role").alias("role"), F.lit("destroyed").alias("kind"),
                    F.lit("missing").alias("cause"),
                    absence_message(F.col("prev_role"), F.col("name")).alias("message"),
                    F.col("prev_pos").alias("pos"), "seq", F.lit(1).alias("_cause_rank")))
    return phase.unionByName(gone)


LIFECYCLE_COLUMNS = ["scope", "event_seq", "poll_id", "poll_ts", "name", "role", "kind", "cause",
                     "message"]


def _stretches(lst: DataFrame) -> DataFrame:
    """Maximal runs of consecutive successful polls listing a pod (gaps and islands)."""
    ranked = number_within(lst, ["scope", "name"], F.floor(F.col("seq") / F.lit(1 << 14)),
                           [F.col("seq")], out="_rn")
    return (ranked.withColumn("_island", F.col("seq") - F.col("_rn"))
            .groupBy("scope", "name", "_island")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.min_by("poll_id", "seq").alias("first_poll_id"),
                 F.min("poll_ts").alias("first_seen"), F.max("poll_ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("polls"),
                 F.min_by("phase", "seq").alias("first_phase"),
                 F.max_by("phase", "seq").alias("last_phase"),
                 F.min_by("pos", "seq").alias("first_pos"),
                 F.max_by(F.struct("role", "ready", "created", "labels", "poll_id"), "seq").alias("last"))
            .drop("_island"))


def _scope_last(polls: DataFrame) -> DataFrame:
    return polls.groupBy("scope").agg(F.max("seq").alias("scope_last_seq"),
                                      F.max("poll_ts").alias("scope_last_ts"))


def pod_lifetimes(lst: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per continuous stretch of listings of a pod."""
    st = _stretches(lst).join(_scope_last(polls), "scope")
    return st.select("scope", "name", "first_poll_id", "first_seen", "last_seen", "polls",
                     "first_phase", "last_phase", F.col("last.role").alias("role"),
                     (F.col("last_seq") < F.col("scope_last_seq")).alias("ended"))


def last_listings(lst: DataFrame) -> DataFrame:
    """The last listing of each pod: scope, name, poll_id, poll_ts, phase, role, ready, created, labels."""
    return (lst.groupBy("scope", "name")
            .agg(F.max_by(F.struct("poll_id", "poll_ts", "phase", "role", "ready", "created", "labels"),
                          "poll_id").alias("l"))
            .select("scope", "name", "l.*"))


def pod_state_from_last(last: DataFrame, polls: DataFrame) -> DataFrame:
    """Pod state from each pod's last listing and the numbered successful polls.

    A pod missing from the poll after its last listing is 'removing' with a
    deadline of that poll's time + 5 s, and is dropped at the first later
    poll whose time is past the deadline. Poll times rise with poll ids, so a
    pod is still held iff the scope's last poll time is within its deadline.
    """
    seq_of = polls.select("scope", "poll_id", "seq")
    nxt = polls.select("scope", (F.col("seq") - 1).alias("seq"),
                       (F.col("poll_ts") + F.expr(f"INTERVAL {TOMBSTONE_SECONDS} SECONDS")).alias("deadline"))
    st = (last.join(shuffled(seq_of), ["scope", "poll_id"]).join(shuffled(nxt), ["scope", "seq"], "left")
          .join(_scope_last(polls), "scope"))
    listed_last = F.col("seq") == F.col("scope_last_seq")
    held = listed_last | (F.col("scope_last_ts") <= F.col("deadline"))
    return st.filter(held).select(
        "scope", "name",
        F.when(listed_last, F.col("phase")).otherwise(F.lit("removing")).alias("status"),
        "role", "ready", "created", F.col("poll_id").alias("last_seen_poll_id"), "labels")


def state_entries(lst: DataFrame, polls: DataFrame) -> DataFrame:
    """Per pod: the poll (seq, poll_id) and position where its current held period began.

    A pod re-enters the state when it is listed again after being dropped;
    while it is only 'removing', a new listing continues the same period.
    """
    ts_of = polls.select("scope", "seq", "poll_ts")
    st = _stretches(lst)
    after = ts_of.select("scope", (F.col("seq") - 1).alias("last_seq"),
                         (F.col("poll_ts") + F.expr(f"INTERVAL {TOMBSTONE_SECONDS} SECONDS"))
                         .alias("deadline"))
    before_start = ts_of.select("scope", (F.col("seq") + 1).alias("first_seq"),
                                F.col("poll_ts").alias("ts_before_start"))
    st = (st.join(shuffled(after), ["scope", "last_seq"], "left")
          .join(shuffled(before_start), ["scope", "first_seq"], "left"))
    w = Window.partitionBy("scope", "name").orderBy("first_seq")
    prev_deadline = F.lag("deadline").over(w)
    st = st.withColumn("_prev_deadline", prev_deadline)
    starts_period = F.col("_prev_deadline").isNull() | (F.col("ts_before_start") > F.col("_prev_deadline"))
    entry = (st.filter(starts_period).groupBy("scope", "name")
             .agg(F.max_by(F.struct("first_seq", "first_pos", "first_poll_id"), "first_seq").alias("e")))
    return entry.select("scope", "name", F.col("e.first_seq").alias("entry_seq"),
                        F.col("e.first_pos").alias("entry_pos"),
                        F.col("e.first_poll_id").alias("entry_poll_id"))


def pod_state_with_entry(lst: DataFrame, polls: DataFrame) -> DataFrame:
    """State after each scope's last successful poll plus when each pod entered it."""
    return (pod_state_from_last(last_listings(lst), polls)
            .join(state_entries(lst, polls), ["scope", "name"], "left"))


STATE_COLUMNS = ["scope", "name", "status", "role", "ready", "created", "last_seen_poll_id"]


def pod_state(lst: DataFrame, polls: DataFrame) -> DataFrame:
    return pod_state_from_last(last_listings(lst), polls).select(*STATE_COLUMNS)


def live_executor_pods(state: DataFrame) -> DataFrame:
    """Executor pods not Succeeded (removing counts), numbered by entry into the state."""
    live = state.filter((F.col("role") == "executor") & (F.col("status") != "Succeeded"))
    w = Window.partitionBy("scope").orderBy("entry_seq", "entry_pos", "name")
    return live.select("scope", "name", "status",
                       F.row_number().over(w).cast("int").alias("num"),
                       F.count(F.lit(1)).over(Window.partitionBy("scope")).alias("live_count"),
                       "labels")


def active_driver(lst_by_poll: DataFrame, polls: DataFrame) -> DataFrame:
    """Per successful poll: the first Running notebook pod, else the first Running driver pod.

    ``lst_by_poll`` holds every listed item (not deduplicated by name), so
    "first" is the smallest position.
    """
    labels = F.col("labels")
    notebook = (F.try_element_at(labels, F.lit("app")) == "jupyter-spark") & (F.col("phase") == "Running")
    driver = (F.try_element_at(labels, F.lit("spark-role")) == "driver") & (F.col("phase") == "Running")
    cand = (lst_by_poll.withColumn("_prio", F.when(notebook, 0).when(driver, 1))
            .filter(F.col("_prio").isNotNull())
            .groupBy("poll_id").agg(F.min_by(F.struct("_prio", "name"), F.struct("_prio", "pos")).alias("c")))
    return (polls.join(cand, "poll_id", "left")
            .select("scope", "poll_id", "poll_ts", F.col("c.name").alias("driver_pod"),
                    F.when(F.col("c._prio") == 0, F.lit("client"))
                    .when(F.col("c._prio") == 1, F.lit("cluster")).alias("mode")))


def pod_startup_latency(pods: DataFrame) -> DataFrame:
    """Per (scope, name): role at first listing, first seen, first Pending, first Running."""
    g = pods.groupBy("scope", "name").agg(
        F.min_by("role", F.struct("poll_id", "pos")).alias("role"),
        F.min("poll_ts").alias("first_seen"),
        F.min(F.when(F.col("phase") == "Pending", F.col("poll_ts"))).alias("first_pending"),
        F.min(F.when(F.col("phase") == "Running", F.col("poll_ts"))).alias("first_running"))
    secs = (F.unix_micros("first_running") - F.unix_micros("first_pending")) / F.lit(1_000_000.0)
    return g.withColumn("startup_seconds",
                        F.when(F.col("first_running") >= F.col("first_pending"), secs))


def app_executor_churn(pods: DataFrame) -> DataFrame:
    """Per (scope, application label): executor pods, failed pods, most running at once."""
    ex = (pods.filter(F.col("role") == "executor")
          .withColumn("app_id", F.try_element_at(F.col("labels"), F.lit("spark-app-selector"))))
    per_poll = (ex.groupBy("scope", "app_id", "poll_id")
                .agg(F.count_distinct(F.when(F.col("phase") == "Running", F.col("name"))).alias("running")))
    peaks = per_poll.groupBy("scope", "app_id").agg(F.max("running").alias("max_running"))
    totals = ex.groupBy("scope", "app_id").agg(
        F.count_distinct("name").alias("executor_pods"),
        F.count_distinct(F.when(F.col("phase") == "Failed", F.col("name"))).alias("failed_pods"),
        F.min("poll_ts").alias("first_seen"), F.max("poll_ts").alias("last_seen"))
    return (join_null_safe(totals, peaks, ["scope", "app_id"], "left")
            .select("scope", "app_id", "executor_pods", "failed_pods",
                    F.col("max_running").cast("bigint").alias("max_running"),
                    "first_seen", "last_seen"))
