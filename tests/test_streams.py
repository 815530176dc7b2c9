"""Streams over invented feeds: late rows, restarts, replayed batches and closing reports."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from panelops.session import fresh_folder
from panelops.streaming import liveness

MESSAGES = "msg_id long, kind string, node_id string, exec_id string, sent_at timestamp_ntz, received_at timestamp_ntz, body string"


def at(minute: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)


def deliver(spark, rows, schema, folder):
    """One file per call; returns the schema for the stream."""
    frame = spark.createDataFrame(rows, schema)
    frame.coalesce(1).write.mode("append").parquet(folder)
    return frame.schema


def test_late_heartbeats_correct_closed_intervals(spark):
    # invented heartbeats; the last one arrives three hours late and joins two intervals that were closed
    beats = [[(1, 0, 0), (2, 1, 1), (3, 3, 3), (4, 400, 400)], [(4, 400, 401), (5, 2, 182)], [(6, 500, 500)]]
    source, store, checkpoint = (fresh_folder(spark, n) for n in ("late", "late-store", "late-ck"))
    for part in beats:
        schema = deliver(spark, [(i, "heartbeat", "n1", None, at(sent), at(got), "{}") for i, sent, got in part], MESSAGES, source)
        liveness.stream_heartbeats(spark, source, schema, checkpoint, store).awaitTermination()
    log = [(r.change, r.start, r.end, r.n_heartbeats) for r in spark.read.parquet(f"{store}/closed").orderBy("_batch", "start").collect()]
    assert log == [
        ("closed", at(0), at(2.5), 2), ("closed", at(3), at(4.5), 1),
        ("corrected", at(0), at(4.5), 4), ("removed", at(3), at(4.5), 1),
        ("closed", at(400), at(401.5), 1),
    ]
    found = {(r.start, r.end, r.n_heartbeats) for r in liveness.read_node_liveness(spark, store).collect()}
    assert found == {(at(0), at(4.5), 4), (at(400), at(401.5), 1), (at(500), at(501.5), 1)}
    outages = {tuple(r)[1:3] for r in liveness.read_node_outages(spark, store).collect()}
    assert outages == {(at(4.5), at(400)), (at(401.5), at(500))}


def test_an_interval_runs_on_past_midnight(spark):
    # invented: a beat a minute from 23:58 to 00:02, then exactly 90 seconds, then a microsecond more
    times = [at(1438 + i) for i in range(5)]
    times += [times[-1] + dt.timedelta(seconds=90)]
    times += [times[-1] + dt.timedelta(seconds=90, microseconds=1)]
    events = spark.createDataFrame([("n", t, i, 0.5, float(i)) for i, t in enumerate(times)], "node_id string, sent_at timestamp_ntz, msg_id long, cpu_load double, mem_usage double")
    segments = liveness.day_segments(events)
    assert segments.count() == 3
    assert {(r.start, r.n_heartbeats, r.mem_usage) for r in liveness.joined_intervals(segments).collect()} == {(times[0], 6, 5.0), (times[6], 1, 6.0)}
