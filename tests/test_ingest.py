"""Payload classification, new-bar selection and run-by-run ingest, checked
against a direct sequential replay of the rules."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.helpers import  utc

PAYLOAD_SCHEMA = ("fetch_id bigint, symbol string, requested_at timestamp, range_start timestamp, "
                  "range_end timestamp, landed_at timestamp, body string")
WATCH_SCHEMA = "symbol string, optional boolean, added_at timestamp"
T = datetime(2027, 1, 4, 15, tzinfo=timezone.utc)


def body(values=None, status="ok", message=None):
    doc = {"meta": {"symbol": "X"}, "status": status}
    if values is not None:
        doc["values"] = values
    if message is not None:
        doc["message"] = message
    return json.dumps(doc)


def value(ts, close, volume="100"):
    v = {"datetime": ts, "open": str(close), "high": str(close + 1), "low": str(close - 1), "close": str(close)}
    if volume is not None:
        v["volume"] = volume
    return v


def payloads_df(spark, rows):
    full = [(fid, sym, req, req - timedelta(hours=2), req, req + timedelta(minutes=5), b)
            for fid, sym, req, b in rows]
    return spark.createDataFrame(full, PAYLOAD_SCHEMA)


def watch_df(spark, rows):
    return spark.createDataFrame([(s, o, T) for s, o in rows], WATCH_SCHEMA)


def replay(payload_rows, watch, stored_marks):
    """Direct sequential statement of run-by-run ingest."""
    optional = {s for s, o in watch if o}
    runs = {}
    seen = set()
    for fid, sym, req, b in payload_rows:
        if fid in seen:
            continue
        seen.add(fid)
        runs.setdefault(req, []).append((fid, sym, b))
    marks = dict(stored_marks)
    out = []
    for req in sorted(runs):
        decoded, fatal = [], False
        for fid, sym, b in runs[req]:
            try:
                doc = json.loads(b)
                vals = doc["values"]
                assert vals
                times = [datetime.strptime(v["datetime"], "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
                         for v in vals]
            except Exception:
                fatal = fatal or sym not in optional
                continue
            decoded.append((sym, times))
        if fatal:
            continue
        run_marks = dict(marks)
        for sym, times in decoded:
            for t in times:
                if sym not in marks or t > marks[sym]:
                    out.append((sym, t, req))
                    run_marks[sym] = max(run_marks.get(sym, t), t)
        marks = run_marks
    return sorted(out)


def test_numbers_and_times_are_read_as_written(spark):
    from tidemark.functions import parse_instant, parse_number
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("12.5d", " 2026-01-05 14:30:00"), ("1f", "2026-01-05 14:30:00"), (" 1.5e2 ", "x")], "n string, t string")
    got = rows.select(parse_number(F.col("n")).alias("n"), parse_instant("t").isNotNull().alias("t")).collect()
    assert [tuple(r) for r in got] == [(None, False), (None, True), (150.0, False)]


def test_a_second_ingest_into_a_store_adds_nothing(spark, small_dir, scratch_dir):
    from tidemark.plans import catalog

    store = f"{scratch_dir}/bars"
    first = catalog.ingest_quotes_job(spark, small_dir, store).count()
    assert first > 0 and spark.read.parquet(store).count() == first
    assert catalog.ingest_quotes_job(spark, small_dir, store).count() == 0
    assert spark.read.parquet(store).count() == first
    status = spark.read.parquet(f"{store}-status")
    assert status.filter("reason is not null").count() > 0 and status.count() == status.select("fetch_id").distinct().count()
