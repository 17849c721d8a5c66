import gzip
from pathlib import Path

import pytest
import zstandard

from tidewater.operators import run_history as rh
from tidewater.plans import history_reports as h
from tidewater.sources.eventlog import event_table, parse_event_lines, read_event_log_folder

from oracle import assert_same, duck

CASES = [
    ("run_history", h.RUN_HISTORY_SQL),
    ("job_run_history", h.JOB_RUN_HISTORY_SQL),
    ("executor_run_history", h.EXECUTOR_RUN_HISTORY_SQL),
    ("failed_task_report", h.FAILED_TASK_REPORT_SQL),
    ("event_log_quarantine", h.EVENT_LOG_QUARANTINE_SQL),
    ("app_run_summary", h.APP_RUN_SUMMARY_SQL),
    ("recurring_run_comparison", h.RECURRING_RUN_COMPARISON_SQL),
    ("task_skew_report", h.TASK_SKEW_REPORT_SQL),
    ("app_task_concurrency", h.APP_TASK_CONCURRENCY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_history_matches_sql(spark, data_root, name, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(getattr(h, name)(spark, tables), sql, tables)


def test_quarantine_and_history_on_small_log(spark):
    # Made-up event-log lines for the test: a live log whose last line is cut off.
    path = "s3a://logs/eventlog/app-1.inprogress"
    lines = [
        '{"Event":"SparkListenerJobStart","Job ID":0,"Submission Time":1000,"Stage IDs":[0,1]}',
        '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Stage Attempt ID":0,'
        '"Task Info":{"Task ID":1,"Executor ID":"1","Finish Time":2000,"Failed":false},'
        '"Task Metrics":{"Executor Run Time":5,"Input Metrics":{"Bytes Read":10}}}',
        '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Stage Attempt ID":0,'
        '"Task End Reason":{"Reason":"ExceptionFailure","Class Name":"java.io.IOException"},'
        '"Task Info":{"Task ID":2,"Executor ID":"2","Finish Time":2500,"Failed":true}}',
        '{"Event":"SparkListenerStageCompleted","Stage Info":{"Stage ID":0,"Stage Attempt ID":0,'
        '"Number of Tasks":2,"Failure Reason":"boom"}}',
        '{"NoEvent":1}',
        '{"Event":"SparkListenerTaskEnd","Stage ID":1,"Stage Att',
    ]
    df = spark.createDataFrame([(path, i + 1, l) for i, l in enumerate(lines)],
                               "log_path string, line_no long, line string")
    bad = {r.line_no: r for r in rh.quarantine_lines(df).collect()}
    assert set(bad) == {5, 6}
    assert bad[5].reason == "no_event" and not bad[5].last_line
    assert bad[6].reason == "unparseable" and bad[6].last_line
    hist = {(r.stage_id, r.attempt_id): r for r in rh.run_history(parse_event_lines(df)).collect()}
    s0 = hist[(0, 0)]
    assert s0.app_id == "app-1" and s0.finished is False and s0.job_id == 0
    assert (s0.status, s0.num_tasks, s0.tasks, s0.failed_tasks, s0.input_bytes) == ("FAILED", 2, 2, 1, 10)
    failed = rh.failed_task_report(parse_event_lines(df)).collect()
    assert [(r.task_id, r.error_class) for r in failed] == [(2, "java.io.IOException")]


def test_app_summary_counts_lines(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r.log_path: r for r in h.app_run_summary(spark, tables).collect()}
    _, rows = duck("SELECT log_path, COUNT(*) FROM run_log_lines GROUP BY 1", tables)
    assert set(got) == {p for p, _ in rows}
    _, bad = duck(f"SELECT log_path, COUNT(*) FROM ({h.EVENT_LOG_QUARANTINE_SQL}) GROUP BY 1", tables)
    for p, n in bad:
        assert got[p].bad_lines == n


def test_classifier_scores_every_finished_stage(spark, data_root):
    tables = f"{data_root}/sf0.1"
    preds = h.stage_failure_classifier(spark, tables)
    hist = h.run_history(spark, tables).filter("status IS NOT NULL")
    assert preds.count() == hist.count()
    held = [r for r in preds.collect() if r.split == "holdout"]
    assert held
    accuracy = sum(r.failed == r.predicted_failed for r in held) / len(held)
    base = max(sum(r.failed for r in held), sum(not r.failed for r in held)) / len(held)
    assert accuracy >= base - 0.05


# Made-up event-log lines for the tests below.
TASK = ('{"Event":"SparkListenerTaskEnd","Stage ID":0,"Stage Attempt ID":0,"Task Info":{"Task ID":%s,'
        '"Executor ID":"1","Finish Time":2000,"Failed":false},"Task Metrics":{"Executor Run Time":5}}')
STAGE = ('{"Event":"SparkListenerStageCompleted","Stage Info":{"Stage ID":0,"Stage Attempt ID":0,'
         '"Number of Tasks":2}}')


def test_one_mistyped_field_leaves_the_rest_of_a_line(spark):
    df = spark.createDataFrame([("logs/app-1", 1, TASK % '"seven"'), ("logs/app-1", 2, TASK % 2)],
                               "log_path string, line_no long, line string")
    rows = parse_event_lines(df).orderBy("line_no").select("valid", "ev.`Task Info`.*").collect()
    assert [(r.valid, r["Task ID"], r["Executor ID"]) for r in rows] == [(True, None, "1"), (True, 2, "1")]


def test_only_objects_with_a_text_event_are_events(spark):
    expected = {'{"Event":5}': "no_event", '{"Event":"5"}': None, '{"Event":{"a":1}}': "no_event",
                '{"Event":true}': "no_event", '{"Event":null}': "no_event", '{"Event":"A"} more': "unparseable",
                '{"Event":"A"}{"Event":"B"}': "unparseable", '["Event"]': "unparseable", "": "unparseable",
                "null": "unparseable", ' {"Event":"A"} ': None, '{"Event":"A","Stage ID":"x"}': None}
    df = spark.createDataFrame([("log", n, line) for n, line in enumerate(expected)],
                               "log_path string, line_no long, line string")
    found = {r.line: r.reason for r in rh.quarantine_lines(df).collect()}
    assert found == {line: reason for line, reason in expected.items() if reason}
    valid = {r.line_no for r in parse_event_lines(df).filter("valid").collect()}
    assert valid == {n for n, reason in enumerate(expected.values()) if reason is None}


def test_plain_compressed_and_rolling_logs_give_the_same_history(spark, scratch_dir):
    lines = [TASK % 1, TASK % 2, STAGE]
    whole = "".join(line + "\n" for line in lines).encode()
    pack = zstandard.ZstdCompressor().compress
    rolling = "rolling/eventlog_v2_app-1/"
    files = {
        "plain/app-1": whole, "gzip/app-1.gz": gzip.compress(whole), "packed/app-1.zstd": pack(whole),
        rolling + "appstatus_app-1": b"", rolling + "events_1_app-1.zstd": pack(whole[:len(lines[0]) + 1]),
        rolling + "events_2_app-1.zstd": pack(whole[len(lines[0]) + 1:]),
        "live/eventlog_v2_app-1/appstatus_app-1.inprogress": b"", "live/eventlog_v2_app-1/events_1_app-1": whole,
        "live-packed/app-1.zstd.inprogress": pack(whole)}
    for name, content in files.items():
        path = Path(scratch_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    def history(folder):
        return [row.asDict() for row in
                rh.run_history(parse_event_lines(read_event_log_folder(spark, f"{scratch_dir}/{folder}"))).collect()]

    plain = history("plain")
    assert [(r["app_id"], r["tasks"], r["finished"]) for r in plain] == [("app-1", 2, True)]
    assert history("gzip") == history("packed") == history("rolling") == plain
    assert history("live") == history("live-packed") == [{**plain[0], "finished": False}]


def test_event_table_is_the_same_in_every_layout(spark, scratch_dir):
    """Twelve rolled files, whose numbers sort otherwise as text, hold the lines that a single file has."""
    lines = ['{"Event":"A","Job ID":%d}' % k for k in range(30)] + [
        "torn {", "", '{"Event":"B","Stage ID":"x","Stage Info":{"Stage ID":4,"Stage Attempt ID":1}}', TASK % 3,
        '{"Event":"C","Executor ID":7,"Task Info":{"Executor ID":"8"}}', '{"Event":5}', "last"]
    pack, text = zstandard.ZstdCompressor().compress, lambda some: "".join(line + "\n" for line in some).encode()
    files = {"plain/app-1": text(lines), "packed/app-1.zstd": pack(text(lines)), "gzip/app-1.gz": gzip.compress(text(lines)),
             "live/app-1.zstd.inprogress": pack(text(lines))}
    for k in range(12):
        part = text(lines[k * 4:(k + 1) * 4])
        files[f"rolled/eventlog_v2_app-1/events_{k + 1}_app-1"] = part
        files[f"rolled-packed/eventlog_v2_app-1/events_{k + 1}_app-1.zstd"] = pack(part)
    for name, content in files.items():
        path = Path(scratch_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    table = lambda folder: sorted(map(tuple, event_table(read_event_log_folder(spark, f"{scratch_dir}/{folder}")).collect()))
    expected = [("app-1", True, k + 1, "A", k, None, None, None) for k in range(30)] + [
        ("app-1", True, 33, "B", None, 4, 1, None), ("app-1", True, 34, "SparkListenerTaskEnd", None, 0, 0, "1"),
        ("app-1", True, 35, "C", None, None, None, "8")]
    for folder in ("plain", "packed", "gzip", "rolled", "rolled-packed"):
        assert table(folder) == expected, folder
    assert table("live") == [(app, False, *rest) for app, _, *rest in expected]
