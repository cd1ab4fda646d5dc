"""Substring search with an index: the same rows as a full scan, from fewer files. All messages are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from urllib.parse import unquote, urlparse

from intakeflow.plans.events import indexed_log_search, log_search
from intakeflow.session import store
from intakeflow.sources.text_index import files_without, piece_index, that_may_hold

EVENTS = ("event_id string, timestamp timestamp, service string, event string, level string, "
          "correlation_id string, message string, payload string")
MESSAGES = [["fila rechazada", None], ["rech y echaz", "ok"], [None, None], ["ño", ""], ["todo bien", "carga"], ["rechazo: ñandú"]]


def write_log(spark, folder, messages, first=0):
    for n, lines in enumerate(messages, first):
        rows = [(f"{n}-{i}", dt.datetime(2026, 3, 2), "pipeline", "e", "info", None, m, "{}") for i, m in enumerate(lines)]
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(f"{folder}/system_events.parquet")


def found(spark, folder, substring, index=None):
    return sorted(r.event_id for r in log_search(spark, folder, substring=substring, index=index).collect())


def test_search_finds_the_same_rows_in_fewer_files(spark, tmp_path):
    folder = str(tmp_path / "with space")
    write_log(spark, folder, MESSAGES)
    log = spark.read.parquet(f"{folder}/system_events.parquet")
    index = store(piece_index(log, "message"), "log-index")
    for substring in ("rechaz", "ñandú", "ño", "", "bien", "nowhere", "aza"):
        assert found(spark, folder, substring, index) == found(spark, folder, substring)
    # The second file holds all pieces of the word, though not the word, so it is read too.
    assert len(files_without(index, "rechaz")) == 3
    write_log(spark, folder, [["otro rechazo"]], first=9)
    assert found(spark, folder, "rechaz", index) == ["0-0", "5-0", "9-0"]


def test_files_that_cannot_match_are_not_opened(spark, tmp_path):
    folder = str(tmp_path)
    write_log(spark, folder, MESSAGES)
    index = store(piece_index(spark.read.parquet(f"{folder}/system_events.parquet"), "message"), "log-index")
    log = spark.read.schema(EVENTS).parquet(f"{folder}/system_events.parquet")
    skipped = files_without(index, "ñandú")
    for file in skipped:  # made-up damage: reading such a file would fail
        Path(unquote(urlparse(file).path)).write_bytes(b"damaged")
    assert len(skipped) == len(MESSAGES) - 1
    assert [r.event_id for r in that_may_hold(log, index, "ñandú").collect()] == ["5-0"]


def test_search_of_the_given_log(spark, sf001):
    assert sorted(indexed_log_search(spark, sf001).collect()) == sorted(log_search(spark, sf001).collect())
