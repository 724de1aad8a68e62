"""Small made-up bar tables for hand-worked cases."""

from datetime import datetime, timedelta, timezone

BAR_SCHEMA = ("symbol string, ts timestamp, open double, high double, low double, close double, "
              "volume double, loaded_at timestamp")

T0 = datetime(2026, 3, 2, 14, 30, tzinfo=timezone.utc)


def hourly(symbol, closes, start=T0, step=timedelta(hours=1), volume=100.0):
    """Made-up bars: high = close + 1, low = close - 1, open = close."""
    rows = []
    for i, c in enumerate(closes):
        ts = start + i * step
        rows.append((symbol, ts, float(c), float(c) + 1, float(c) - 1, float(c), volume, ts))
    return rows


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_seq(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("symbol", "seq").collect()]


def utc(value):
    """Collected timestamps come back naive in the UTC session zone."""
    if value is None or value.tzinfo is not None:
        return value
    return value.replace(tzinfo=timezone.utc)
