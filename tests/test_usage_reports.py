"""Executor hours and losses, the audit of applications, and restated revenue."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import executor_usage, restatements
from tidewater.operators import run_history as rh
from tidewater.operators.sales import clean_sales
from tidewater.plans import history_reports, sales_reports, telemetry_reports
from tidewater.sources.csv import csv_scan_typed
from tidewater.sources.eventlog import parse_event_lines

from oracle import assert_same

CASES = [
    (telemetry_reports.executor_hours, telemetry_reports.EXECUTOR_HOURS_SQL),
    (history_reports.application_audit, history_reports.APPLICATION_AUDIT_SQL),
    (history_reports.run_setting_changes, history_reports.RUN_SETTING_CHANGES_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[report.__name__ for report, _ in CASES])
def test_reports_match_sql(spark, data_root, report, sql):
    """On tables large enough for applications that run again."""
    tables = f"{data_root}/sf0.1"
    found = report(spark, tables)
    assert found.count() > 0
    assert_same(found, sql, tables)


@pytest.mark.parametrize("report,sql", CASES[:2], ids=[report.__name__ for report, _ in CASES[:2]])
def test_reports_match_sql_on_odd_rows(spark, odd_dir, report, sql):
    assert_same(report(spark, odd_dir), sql, odd_dir)


def test_listings_are_split_at_full_hours(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2025-03-01T{text}")
    polls = spark.createDataFrame(
        [("s", 1, at("09:59:59.500000"), 1), ("s", 2, at("12:00:00"), 2), ("s", 3, at("12:00:00"), 3), ("s", 4, at("12:00:01"), 4)],
        "scope string, poll_id bigint, poll_ts timestamp, seq bigint")
    app = {"spark-app-selector": "a"}
    pods = spark.createDataFrame(
        [("s", 1, "executor", "Running", app), ("s", 1, "executor", "Running", app), ("s", 1, "executor", "Pending", {}),
         ("s", 1, "driver", "Running", app), ("s", 2, "executor", "Running", app), ("s", 3, "executor", "Pending", app),
         ("s", 4, "executor", "Running", app)],
        "scope string, poll_id bigint, role string, phase string, labels map<string, string>")
    found = {(row.app_id, row.hour.hour): tuple(row)[3:] for row in executor_usage.executor_hours(pods, polls).collect()}
    assert found == {("a", 9): (1.0, 0.0, 2), ("a", 10): (7200.0, 0.0, 2), ("a", 11): (7200.0, 0.0, 2), ("a", 12): (0.0, 1.0, 0),
                     (None, 9): (0.0, 0.5, 0), (None, 10): (0.0, 3600.0, 0), (None, 11): (0.0, 3600.0, 0)}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_losses_carry_the_last_metrics_before_them(spark, data_root, which):
    tables = f"{data_root}/{which}"
    metrics = {}
    for row in telemetry_reports.executor_snapshots(spark, tables).collect():
        metrics.setdefault((row.scope, row.app_id, row.executor_id), []).append(row)
    listed = {}
    for row in telemetry_reports.pod_snapshots(spark, tables).collect():
        listed.setdefault((row.scope, row.name), {})[row.poll_id] = row.labels
    expected = set()
    for event in telemetry_reports.pod_lifecycle_events(spark, tables).collect():
        if event.role != "executor" or event.kind not in ("failed", "destroyed"):
            continue
        polls = listed[event.scope, event.name]
        labels = polls[max(poll for poll in polls if poll < event.poll_id or event.cause == "phase" and poll == event.poll_id)]
        app, executor = labels.get("spark-app-selector"), labels.get("spark-exec-id")
        before = [row for row in metrics.get((event.scope, app, executor), []) if row.poll_ts <= event.poll_ts]
        last = max(before, key=lambda row: (row.poll_ts, row.poll_id, -row.pos), default=None)
        expected.add((event.scope, event.event_seq, event.poll_ts, event.name, event.kind, event.cause, app, executor, *(
            ((event.poll_ts - last.poll_ts).total_seconds(), last.active_tasks,
             last.memory_used / last.max_memory if last.max_memory else None, last.total_shuffle_write) if last else [None] * 4)))
    assert {tuple(row) for row in telemetry_reports.executor_loss_report(spark, tables).collect()} == expected
    assert any(row[8] is not None for row in expected)


def test_settings_are_compared_with_the_run_before(spark):
    # Made-up logs of three runs of one application; the last has no properties.
    def log(name, start, *environments):
        lines = ['{"Event":"SparkListenerApplicationStart","App Name":"daily","Timestamp":%d}' % start,
                 *['{"Event":"SparkListenerEnvironmentUpdate",%s}' % found for found in environments],
                 '{"Event":"SparkListenerApplicationEnd","Timestamp":%d}' % (start + 5)]
        return [(f"logs/{name}", n, line) for n, line in enumerate(lines, 1)]

    lines = spark.createDataFrame(
        log("a", 1, '"Spark Properties":{"x":"1","gone":"1","same":" S","empty":null}')
        + log("b", 2, '"Spark Properties":{"x":"9"}', '"Spark Properties":{"same":" S","new":"é","x":"2","empty":null}')
        + log("c", 3, '"Spark Properties":[]'), "log_path string, line_no bigint, line string")
    found = rh.run_setting_changes(rh.app_run_summary(parse_event_lines(lines)), rh.run_settings(lines)).collect()
    assert {tuple(row) for row in found} == {("logs/b", "b", "a", "x", "changed", "1", "2"),
                                             ("logs/b", "b", "a", "gone", "removed", "1", None),
                                             ("logs/b", "b", "a", "new", "added", None, "é")}


def test_late_lines_restate_revenue(spark):
    # Made-up landed lines; the fourth file's folders name no date.
    sale = '7,C1,"Lamp, small",Home,%d,%s,%s,North'
    lines = [("in/2025/01/02/a.csv", 1, "header"), ("in/2025/01/02/a.csv", 2, sale % (2, "1.50", "2025-01-01")),
             ("in/2025/01/02/a.csv", 2, sale % (2, "1.50", "2025-01-01")), ("in/2025/01/02/a.csv", 3, sale % (2, "1.50", "2025-01-01")),
             ("in/2025/01/02/a.csv", 4, sale % (0, "1.50", "2025-01-01")), ("in/2025/01/02/a.csv", 5, " "),
             ("2024/2025/01/05/b.csv", 2, sale % (1, "4", "2025-01-01")), ("2024/2025/01/05/b.csv", 3, sale % (1, "", "soon")),
             ("in/2025/13/05/c.csv", 2, sale % (1, "10", "2025-01-01"))]
    clean = restatements.clean_landed_lines(spark.createDataFrame(lines, "path string, line_no bigint, line string"))
    day = lambda k: dt.date(2025, 1, k)
    assert {tuple(row) for row in restatements.revenue_restatements(clean).collect()} == {
        (day(1), None, 1, 10.0, 1, 10.0, None), (day(1), day(2), 2, 6.0, 3, 16.0, 1), (day(1), day(5), 1, 4.0, 4, 20.0, 4),
        (None, day(5), 1, None, 1, None, None)}


def test_restatements_end_at_the_revenue_of_the_typed_load(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/order_csv.parquet").filter("line_no > 1").dropDuplicates(["path", "line_no"])
    lines.select("line").write.option("header", "true").text(scratch_dir + "/lines")
    # Spark's text files have no header line, so each file gets one in front, as landed files have.
    spark.read.text(scratch_dir + "/lines", wholetext=True).selectExpr("concat('header\n', value)").write.text(scratch_dir + "/landed")
    loaded = clean_sales(csv_scan_typed(spark, scratch_dir + "/landed"))
    found = sales_reports.revenue_restatements(spark, sf001)
    ours = found.groupBy("order_date").agg(F.sum("lines_added"), F.round(F.sum("revenue_added"), 2)).collect()
    theirs = loaded.groupBy("order_date").agg(F.count("*"), F.round(F.sum("total_amount"), 2)).collect()
    assert set(map(tuple, ours)) == set(map(tuple, theirs))
