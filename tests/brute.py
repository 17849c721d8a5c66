"""Straightforward single-process re-statement of the telemetry rules.

It walks each scope's polls one by one, the way a live monitor would, and is
used only as an independent check of the distributed operators on small
tables.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pyarrow.parquet as pq

TOMBSTONE = dt.timedelta(seconds=5)


def load(path):
    rows = pq.read_table(path).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["poll_id"] in seen:
            continue
        seen.add(r["poll_id"])
        for k in ("poll_ts", "landed_ts"):
            if r.get(k) is not None and r[k].tzinfo is not None:
                r[k] = r[k].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(r)
    out.sort(key=lambda r: (r["scope"], r["poll_id"]))
    return out


def load_in_time(path):
    """Polls without the late ones: those of a scope with a lower id than one that landed strictly earlier."""
    rows, highest, kept = load(path), {}, []
    rows.sort(key=lambda r: r["landed_ts"])
    for _, group in itertools.groupby(rows, key=lambda r: r["landed_ts"]):
        group = list(group)
        kept += [r for r in group if r["poll_id"] > highest.get(r["scope"], -1)]
        for r in group:
            highest[r["scope"]] = max(highest.get(r["scope"], -1), r["poll_id"])
    return sorted(kept, key=lambda r: (r["scope"], r["poll_id"]))


def _obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _arr(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def role_of(labels, name):
    if "spark-role" in labels:
        return labels["spark-role"]
    app = labels.get("app")
    if app == "minio":
        return "minio"
    if app == "spark-history":
        return "history"
    if app == "jupyter-spark":
        return "jupyter"
    if name.startswith("spark-operator"):
        return "operator"
    return "unknown"


def pod_items(doc):
    out = []
    for pos, item in enumerate(doc.get("items") or []):
        md = item.get("metadata") or {}
        st = item.get("status") or {}
        name = md.get("name") or "unknown"
        labels = md.get("labels") or {}
        cs = st.get("containerStatuses") or []
        ready = len(cs) > 0 and all(bool((c or {}).get("ready")) for c in cs)
        out.append(dict(pos=pos, name=name, phase=st.get("phase") or "Unknown", labels=labels,
                        role=role_of(labels, name), ready=ready))
    return out


def successful_pod_polls(rows):
    out = []
    for r in rows:
        doc = _obj(r["payload"]) if r["ok"] else None
        if doc is not None:
            out.append((r, pod_items(doc)))
    return out


def _kind(phase, role):
    if phase == "Failed":
        return "failed"
    if role in ("driver", "executor"):
        if phase == "Pending":
            return "creating"
        if phase == "Running":
            return "started"
        if phase == "Succeeded":
            return "completed" if role == "driver" else "destroyed"
    return None


def _msg(kind, role, name):
    word = "Driver" if role == "driver" else "Executor"
    return {
        "creating": f"[PENDING] {word} Pod [{name}] creating...",
        "started": f"[DRIVER] Driver Pod [{name}] started" if role == "driver"
        else f"[EXECUTOR] Executor Pod [{name}] started",
        "completed": f"[OK] Driver Pod [{name}] completed",
        "destroyed": f"[OK] Executor Pod [{name}] destroyed",
        "failed": f"[ERROR] Pod [{name}] failed",
    }[kind]


def pod_walk(rows):
    """Returns (lifecycle events, final state per scope, live executor order per scope)."""
    events, states = [], {}
    by_scope = {}
    for r, items in successful_pod_polls(rows):
        by_scope.setdefault(r["scope"], []).append((r, items))
    for scope, polls in by_scope.items():
        state = {}      # name -> dict(status, role, ready, last_seen_poll_id, entry)
        prev_listed = {}  # name -> (phase, pos)
        seq = 0
        scope_events = []
        for r, items in polls:
            listed = {}
            for it in items:
                listed[it["name"]] = it   # later position wins
            phase_ev = []
            for name, it in listed.items():
                before = prev_listed.get(name)
                if before is None or before[0] != it["phase"]:
                    kind = _kind(it["phase"], it["role"])
                    if kind:
                        phase_ev.append((it["pos"], name, it["role"], kind, _msg(kind, it["role"], name)))
            gone_ev = []
            for name, (phase, pos, role) in prev_listed.items():
                if name not in listed and role in ("driver", "executor"):
                    gone_ev.append((pos, name, role, "destroyed",
                                    f"[OK] {'Driver' if role == 'driver' else 'Executor'} Pod [{name}] destroyed"))
            for cause, evs in (("phase", sorted(phase_ev)), ("missing", sorted(gone_ev))):
                for pos, name, role, kind, msg in evs:
                    scope_events.append(dict(scope=scope, poll_id=r["poll_id"], poll_ts=r["poll_ts"],
                                             name=name, role=role, kind=kind, cause=cause,
                                             message=msg))
            # state update
            for name, it in listed.items():
                if name not in state:
                    entry = (r["poll_id"], it["pos"])
                else:
                    entry = state[name]["entry"]
                state[name] = dict(status=it["phase"], role=it["role"], ready=it["ready"],
                                   last_seen_poll_id=r["poll_id"], entry=entry, deadline=None,
                                   labels=it["labels"])
            for name in prev_listed:
                if name not in listed and name in state:
                    state[name]["status"] = "removing"
                    state[name]["deadline"] = r["poll_ts"] + TOMBSTONE
            for name in list(state):
                d = state[name]["deadline"]
                if state[name]["status"] == "removing" and d is not None and d < r["poll_ts"]:
                    del state[name]
            prev_listed = {n: (it["phase"], it["pos"], it["role"]) for n, it in listed.items()}
        for i, e in enumerate(scope_events):
            e["event_seq"] = i + 1
        events.extend(scope_events)
        states[scope] = state
    return events, states


def api_walk(rows):
    """Connection, shuffle and completion events per scope, numbered."""
    out = []
    by_scope = {}
    for r in rows:
        by_scope.setdefault(r["scope"], []).append(r)
    for scope, polls in by_scope.items():
        connected_before = False
        prev_obs = None
        evs = []
        for r in polls:
            apps = _arr(r["applications"])
            connected = bool(r["driver_found"]) and bool(apps)
            app_id = apps[0].get("id") if connected and isinstance(apps[0], dict) else None
            if connected != connected_before:
                evs.append(dict(scope=scope, poll_id=r["poll_id"], poll_ts=r["poll_ts"], type="spark",
                                message="[OK] Connected to Spark Driver API" if connected
                                else "[DISCONNECT] Spark Driver disconnected"))
            connected_before = connected
            stages = _arr(r["stages"]) if connected else None
            if stages is None:
                continue
            cur = {}
            for pos, s in enumerate(stages[:20]):
                if s.get("stageId") is None or s.get("status") is None:
                    continue
                key = (app_id, s["stageId"], s.get("attemptId") or 0)
                cur.setdefault(key, (pos, s))
            stage_ev = []
            for key, (pos, s) in cur.items():
                sw = s.get("shuffleWriteBytes") or 0
                before = prev_obs.get(key) if prev_obs is not None else None
                if before is not None and (before[1].get("shuffleWriteBytes") or 0) == 0 and sw > 0:
                    stage_ev.append((pos, 0, "shuffle",
                                     f"[SHUFFLE] Stage {s['stageId']} triggered — data exchange between executors"))
                if s["status"] == "COMPLETE" and (before is None or before[1]["status"] != "COMPLETE"):
                    desc = s["name"] if "name" in s and s["name"] is not None else f"Stage {s['stageId']}"
                    stage_ev.append((pos, 1, "stage", f"[OK] Stage {s['stageId']} completed ({desc})"))
            for pos, _, typ, msg in sorted(stage_ev):
                evs.append(dict(scope=scope, poll_id=r["poll_id"], poll_ts=r["poll_ts"], type=typ,
                                message=msg))
            prev_obs = cur
        for i, e in enumerate(evs):
            e["event_seq"] = i + 1
        out.extend(evs)
    return out


def feed(pod_events, app_events):
    rows = []
    for e in pod_events:
        rows.append(((e["poll_ts"], 0, e["scope"], e["event_seq"]), e["scope"], e["poll_ts"], "pod", e["message"]))
    for e in app_events:
        rows.append(((e["poll_ts"], 1, e["scope"], e["event_seq"]), e["scope"], e["poll_ts"], e["type"], e["message"]))
    rows.sort(key=lambda x: x[0])
    counters, out = {}, []
    for _, scope, ts, typ, msg in rows:
        counters[scope] = counters.get(scope, 0) + 1
        out.append(dict(scope=scope, event_seq=counters[scope], ts=ts, time=ts.strftime("%H:%M:%S"),
                        type=typ, message=msg))
    return out


def io_walk(rows):
    """Rise of each executor's counters since its last snapshot."""
    last, out = {}, []
    for r in rows:
        apps, executors = _arr(r["applications"]), _arr(r["executors"])
        if not (r["driver_found"] and apps and executors is not None):
            continue
        for e in executors:
            if e.get("id") in (None, "driver"):
                continue
            now = [e.get(k) or 0 for k in ("totalInputBytes", "totalOutputBytes", "totalShuffleWrite")]
            key = (r["scope"], apps[0].get("id"), e["id"])
            rise = [a - b for a, b in zip(now, last.get(key, [0, 0, 0]))]
            last[key] = now
            out.append((r["scope"], r["poll_id"], *key[1:], *rise, *[x > 0 for x in rise]))
    return out
