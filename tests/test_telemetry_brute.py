import datetime as dt

import pytest

import brute
from tidewater.plans import telemetry_reports as t

WHICH = ["sf0.01", "odd", "sf0.1"]


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=WHICH)
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    pods = brute.load(f"{d}/pod_polls.parquet")
    api = brute.load(f"{d}/api_polls.parquet")
    return d, pods, api


def test_lifecycle_events_match_walk(spark, tables):
    d, pods, _ = tables
    expected, _ = brute.pod_walk(pods)
    got = t.pod_lifecycle_events(spark, d).collect()
    key = ("scope", "event_seq", "poll_id", "name", "role", "kind", "cause", "message")
    exp = sorted(tuple(e[k] for k in key) for e in expected)
    act = sorted(tuple(r[k] for k in key) for r in got)
    assert act == exp


def test_pod_state_matches_walk(spark, tables):
    d, pods, _ = tables
    _, states = brute.pod_walk(pods)
    exp = sorted((scope, n, s["status"], s["role"], s["ready"], s["last_seen_poll_id"])
                 for scope, st in states.items() for n, s in st.items())
    got = sorted((r.scope, r.name, r.status, r.role, r.ready, r.last_seen_poll_id)
                 for r in t.pod_state(spark, d).collect())
    assert got == exp


def test_live_executor_order_matches_walk(spark, tables):
    d, pods, _ = tables
    _, states = brute.pod_walk(pods)
    exp = []
    for scope, st in states.items():
        live = sorted(((s["entry"], n, s["status"]) for n, s in st.items()
                       if s["role"] == "executor" and s["status"] != "Succeeded"))
        exp += [(scope, n, status, i + 1, len(live)) for i, (_, n, status) in enumerate(live)]
    got = sorted((r.scope, r.name, r.status, r.num, r.live_count)
                 for r in t.live_executor_pods(spark, d).collect())
    assert got == sorted(exp)


def test_app_events_match_walk(spark, tables):
    d, _, api = tables
    expected = brute.api_walk(api)
    key = ("scope", "event_seq", "poll_id", "type", "message")
    exp = sorted(tuple(e[k] for k in key) for e in expected)
    act = sorted(tuple(r[k] for k in key) for r in t.app_events(spark, d).collect())
    assert act == exp


def test_activity_feed_matches_walk(spark, tables):
    d, pods, api = tables
    pev, _ = brute.pod_walk(pods)
    exp = brute.feed(pev, brute.api_walk(api))
    key = ("scope", "event_seq", "ts", "time", "type", "message")
    exp = sorted(tuple(e[k] for k in key) for e in exp)
    act = sorted(tuple(_naive(r[k]) for k in key) for r in t.activity_feed_rows(spark, d).collect())
    assert act == exp
