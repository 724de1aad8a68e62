"""As-of matching, pooled series, time parsing and the zone-aware texts."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.functions import berlin_text, parse_instant, utc_text, utc_weekday, utc_month
from tidemark.operators.clean import clean_bars
from tidemark.operators.context import asof_join, market_series, volatility_series
from tidemark.operators.layout import SeriesLayout
from tidemark.operators.market_index import chained_index

from tests.helpers import bars_df, utc


def at(h, m=0, day=2):
    return datetime(2026, 3, day, h, m, tzinfo=timezone.utc)


def bar(symbol, ts, close, volume=1.0):
    return (symbol, ts, close, close + 1, close - 1, close, volume, ts)


def test_asof_matches_latest_row_at_or_before(spark):
    rows = [bar("VIX", at(10), 15.0), bar("VIX", at(12), 16.0)]
    rows += [bar("AAA", at(h), 10.0) for h in (9, 10, 11, 13)]
    bars = bars_df(spark, rows)
    left = clean_bars(bars).filter("symbol = 'AAA'").select("symbol", "seq", "ts")
    out = asof_join(left, volatility_series(bars).select("ts", "_next_ts"), "vix_ts")
    got = [utc(r["vix_ts"]) for r in out.orderBy("seq").collect()]
    assert got == [None, at(10), at(10), at(12)]


def test_match_may_be_days_old(spark):
    rows = [bar("SPY", at(10, day=2), 500.0), bar("AAA", at(10, day=9), 10.0)]
    bars = bars_df(spark, rows)
    left = clean_bars(bars).filter("symbol = 'AAA'").select("symbol", "seq", "ts")
    out = asof_join(left, market_series(bars).select("ts", "_next_ts"), "market_ts")
    assert utc(out.first()["market_ts"]) == at(10, day=2)


def test_pooled_series_prefers_greatest_symbol(spark):
    rows = [bar("QQQ", at(10), 400.0), bar("SPY", at(10), 500.0), bar("QQQ", at(11), 401.0)]
    s = market_series(bars_df(spark, rows)).orderBy("ts").collect()
    assert [r["source_symbol"] for r in s] == ["SPY", "QQQ"]
    assert s[1]["market_return_1"] == pytest.approx(401.0 / 500.0 - 1)


def test_volatility_without_volume_contributes_nothing(spark):
    rows = [bar("VIX", at(10), 15.0, volume=None), bar("AAA", at(11), 10.0)]
    assert volatility_series(bars_df(spark, rows)).count() == 0


@pytest.mark.parametrize("text,expected", [
    ("2025-10-26 02:30:00+02:00", datetime(2025, 10, 26, 0, 30, tzinfo=timezone.utc)),
    ("2025-10-26 02:30:00+01:00", datetime(2025, 10, 26, 1, 30, tzinfo=timezone.utc)),
    ("2027-01-04 14:30:00", datetime(2027, 1, 4, 14, 30, tzinfo=timezone.utc)),
    ("2027-01-04 14:30:00-05:00", datetime(2027, 1, 4, 19, 30, tzinfo=timezone.utc)),
    ("2027-01-04T14:30:00", None),
    ("abc", None),
    ("2027-13-04 14:30:00", None),
])
def test_parse_instant(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_instant("t").alias("ts")).first()["ts"]
    assert utc(got) == expected


def test_parsing_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([("2027-01-04 14:30:00",)], "t string").select(
            F.unix_micros(parse_instant("t")).alias("us")).first()["us"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(datetime(2027, 1, 4, 14, 30, tzinfo=timezone.utc).timestamp() * 1_000_000)


def test_calendar_is_utc(spark):
    df = spark.createDataFrame([("2024-01-01 00:30:00+01:00",)], "t string").select(parse_instant("t").alias("ts"))
    r = df.select(utc_weekday("ts").alias("d"), utc_month("ts").alias("m")).first()
    assert (r["d"], r["m"]) == (6, 12)


@pytest.mark.parametrize("instant,text", [
    (datetime(2025, 10, 26, 0, 30, tzinfo=timezone.utc), "2025-10-26 02:30:00+02:00"),
    (datetime(2025, 10, 26, 1, 30, tzinfo=timezone.utc), "2025-10-26 02:30:00+01:00"),
    (datetime(2026, 3, 29, 0, 59, 59, tzinfo=timezone.utc), "2026-03-29 01:59:59+01:00"),
    (datetime(2026, 3, 29, 1, 0, tzinfo=timezone.utc), "2026-03-29 03:00:00+02:00"),
    (datetime(2026, 7, 1, 12, 0, 0, 500000, tzinfo=timezone.utc), "2026-07-01 14:00:00+02:00"),
])
def test_berlin_text_round_trips(spark, instant, text):
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    r = df.select(berlin_text("ts").alias("b"), utc_text("ts").alias("u")).first()
    assert r["b"] == text
    back = spark.createDataFrame([(r["b"],)], "t string").select(parse_instant("t").alias("ts")).first()["ts"]
    assert utc(back) == instant.replace(microsecond=0)


def test_asof_join_over_dense_and_patchy_context(spark):
    # Made-up context: a row a minute for a day, then a single row weeks later.
    minutes = [at(0) + timedelta(minutes=i) for i in range(1_440)] + [at(0, day=28)]
    bars = bars_df(spark, [bar("VIX", t, 10.0 + i) for i, t in enumerate(minutes)])
    series = volatility_series(bars).select("ts", "_next_ts", "vix_close")
    times = [at(0) + timedelta(minutes=m, seconds=s) for m, s in ((-1, 0), (0, 0), (7, 30), (1_439, 59), (9_000, 0), (37_439, 0), (37_440, 0), (99_999, 1))]
    left = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = {utc(r["ts"]): utc(r["vix_ts"]) for r in asof_join(left, series, "vix_ts").collect()}
    assert got == {t: max((m for m in minutes if m <= t), default=None) for t in times}


def test_chained_index_follows_one_instrument_at_a_time(spark):
    spy, qqq = [100.0, 110.0, None, 120.0], [None, 50.0, 55.0, 66.0]
    rows = [bar(s, at(10 + i), c) for s, closes in (("SPY", spy), ("QQQ", qqq)) for i, c in enumerate(closes) if c]
    for layout in (SeriesLayout(), SeriesLayout(cell_rows=1, chunk_rows=256)):
        found = chained_index(bars_df(spark, rows + rows[:1]), layout=layout).orderBy("ts").collect()
        assert [r["level"] for r in found] == pytest.approx([100, 110, 121, 145.2])
        assert [r["source_symbol"] for r in found] == [None, "SPY", "QQQ", "QQQ"]
    assert found[0]["market_return_1"] is None and found[3]["market_return_1"] == pytest.approx(0.2)
    long = [bar("SPY", at(0) + timedelta(hours=i), 100.0 + i) for i in range(600)]
    found = chained_index(bars_df(spark, long), layout=SeriesLayout(chunk_rows=256)).orderBy("ts").collect()
    assert [r["level"] for r in found] == pytest.approx([100.0 + i for i in range(600)])
    assert found[300]["market_return_5"] == pytest.approx(400 / 395 - 1)
