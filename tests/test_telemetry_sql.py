import pytest

from tidewater.plans import telemetry_reports as t

from oracle import assert_same

CASES = [
    ("executor_snapshots", t.EXECUTOR_SNAPSHOTS_SQL),
    ("job_snapshots", t.JOB_SNAPSHOTS_SQL),
    ("stage_snapshots", t.STAGE_SNAPSHOTS_SQL),
    ("task_progress", t.TASK_PROGRESS_SQL),
    ("executor_memory_peaks", t.EXECUTOR_MEMORY_PEAKS_SQL),
    ("stage_timelines", t.STAGE_TIMELINES_SQL),
    ("connection_events", t.CONNECTION_EVENTS_SQL),
    ("shuffle_summary", t.SHUFFLE_SUMMARY_SQL),
    ("shuffle_peers", t.SHUFFLE_PEERS_SQL),
    ("executor_idle_time", t.EXECUTOR_IDLE_TIME_SQL),
    ("pod_role_readiness", t.POD_ROLE_READINESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_telemetry_matches_sql(spark, data_root, name, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(getattr(t, name)(spark, tables), sql, tables)
