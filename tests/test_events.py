"""Alert merging, run timelines, daily metrics and audit events."""

from __future__ import annotations

import datetime as dt

from intakeflow.operators import events as ev
from intakeflow.operators import intake as ops
from intakeflow.plans.events import alert_scan
from intakeflow.streaming.alerts import initial_state, merge_state

EVENTS = ("event_id string, timestamp timestamp, service string, event string, level string, "
          "correlation_id string, message string, payload string")
T = dt.datetime(2026, 3, 1, 12, 0)


def stored_alerts(spark):
    return spark.createDataFrame([], ", ".join(
        f"{c} {'timestamp' if c.endswith('_at') or c == 'source_timestamp' else 'string'}"
        for c in ev.ALERT_COLUMNS))


def test_ten_equal_warnings_make_one_alert(spark):
    rows = [(f"e{i}", T + dt.timedelta(seconds=i), "pipeline", "pipeline.validation.done",
             "warning", "run-1", f"msg {i}", "{}") for i in range(10)]
    rows += [("e0", T, "pipeline", "pipeline.validation.done", "warning", "run-1", "msg 0", "{}")]
    rows += [("old", T - dt.timedelta(hours=1), "pipeline", "x", "error", None, None, "{}")]
    events = spark.createDataFrame(rows, EVENTS)
    merged, stats = alert_scan(events, stored_alerts(spark), None, 10)
    s = stats.first()
    assert (s["events_scanned"], s["alerts_inserted"], s["alerts_existing"]) == (10, 1, 9)
    a = merged.first()
    assert a["dedup_key"] == "pipeline.validation.done:run-1:warning"
    assert a["source_event_id"] == "e0" and a["last_message"] == "msg 9"
    assert a["status"] == "open" and a["severity"] == "warning"


def test_stream_merge_equals_one_scan_with_late_events(spark):
    rows = [(f"e{i}", T + dt.timedelta(minutes=i), "svc", "ev", "error", "c", f"m{i}", "{}")
            for i in range(6)]
    events = spark.createDataFrame(rows, EVENTS)
    once, _ = alert_scan(events, stored_alerts(spark), None, 10 ** 6)
    late_first = events.filter("event_id in ('e3', 'e4', 'e5')")
    state = merge_state(initial_state(stored_alerts(spark)), ev.alert_candidates(late_first, None, None))
    state = merge_state(state, ev.alert_candidates(events.filter("event_id in ('e0', 'e1', 'e2', 'e5')"), None, None))
    cols = ev.ALERT_COLUMNS
    assert sorted(state.select(cols).collect()) == sorted(once.select(cols).collect())


def test_timeline_orders_and_flags(spark):
    rows = [("b", T + dt.timedelta(seconds=1), "p", "pipeline.run.end", "info", "r", "", "{}"),
            ("a", T, "p", "pipeline.run.start", "info", "r", "", "{}"),
            ("c", T, "p", None, "error", "r", "", "{}"),
            ("d", T, "p", "x", "info", "-", "", "{}")]
    got = ev.timeline(spark.createDataFrame(rows, EVENTS)).collect()
    assert len(got) == 1
    assert got[0]["events"] == ["pipeline.run.start", None, "pipeline.run.end"]
    assert got[0]["finished"] and got[0]["failed"] and got[0]["event_count"] == 3


def test_daily_metrics_replace_or_sum(spark):
    summary = spark.createDataFrame(
        [("a.csv", T, 100, 90, 10, 10, 90, 90), ("b.csv", T + dt.timedelta(hours=2), 20, 20, 0, 0, 20, 20)],
        "source_file string, received_at timestamp, records_in long, valid long, rejected long, "
        "rejects_stored long, patients_inserted long, episodes_inserted long")
    replace = ops.daily_metrics(summary).first()
    assert replace["records_in"] == 20 and replace["runs"] == 2
    assert replace["run_source_file"] == "b.csv"
    assert ops.daily_metrics(summary, "sum").first()["records_in"] == 120


def test_audit_events_order_and_levels(spark):
    summary = spark.createDataFrame([("a.csv", T, 10, 8, 2)], "source_file string, "
                                    "received_at timestamp, records_in long, valid long, rejected long")
    got = ops.audit_events(summary).orderBy("seq").collect()
    assert [r["event"] for r in got] == [
        "pipeline.run.start", "pipeline.validation.done", "pipeline.transformation.done",
        "pipeline.loading.done", "pipeline.rejects.persisted", "pipeline.run.end"]
    assert got[1]["level"] == "warning" and got[1]["records"] == 2


def test_alert_scan_matches_python_merge(spark):
    import os

    from intakeflow.plans.events import alert_scan_batch

    from .conftest import data_root

    path = os.path.join(data_root(), "sf0.01")
    events = {r["event_id"]: r for r in spark.read.parquet(f"{path}/system_events.parquet").collect()}
    stored = {r["dedup_key"]: r.asDict() for r in spark.read.parquet(f"{path}/alerts.parquet").collect()}
    as_of = max(r["timestamp"] for r in events.values())
    start = as_of - dt.timedelta(minutes=10)
    scanned = sorted((r for r in events.values()
                      if r["level"] in ("warning", "error") and start <= r["timestamp"] <= as_of),
                     key=lambda r: (r["timestamp"], r["event_id"]))
    expected = {k: dict(v) for k, v in stored.items()}
    for r in scanned:
        key = f"{r['event'] or 'unknown'}:{r['correlation_id'] or '-'}:{r['level']}"
        if key not in expected:
            expected[key] = {"status": "open", "source_event_id": r["event_id"],
                             "message": r["message"] or "", "first_seen_at": r["timestamp"]}
        expected[key]["last_message"] = r["message"]
        expected[key]["last_seen_at"] = r["timestamp"]
    got = {r["dedup_key"]: r for r in alert_scan_batch(spark, path).collect()}
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        for field in ("status", "source_event_id", "message", "first_seen_at", "last_message",
                      "last_seen_at"):
            assert got[key][field] == want[field], (key, field)
