"""Bounded-window indicators: each looks back a fixed number of rows of its
symbol's series (never time), plus the one-row-ahead label."""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tidemark import settings as S
from tidemark.functions import ratio, ratio_minus_one, utc_month, utc_weekday


def full(n: int, value: Column, seq: str = "seq") -> Column:
    """The value only where a full frame of n rows exists."""
    return F.when(F.col(seq) >= n, value)


def frame(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), 0)


def lag_columns(w: WindowSpec, periods=S.LAG_PERIODS) -> list[Column]:
    return [F.lag("close", n).over(w).alias(f"close_lag_{n}") for n in periods]


def return_columns(w: WindowSpec, periods=S.RETURN_PERIODS) -> list[Column]:
    return [ratio_minus_one(F.col("close"), F.lag("close", n).over(w)).alias(f"return_{n}") for n in periods]


def rolling_columns(w: WindowSpec, windows=S.ROLLING_WINDOWS) -> list[Column]:
    cols = []
    for n in windows:
        cols.append(full(n, F.avg("close").over(frame(w, n))).alias(f"rolling_mean_{n}"))
        cols.append(full(n, F.stddev_samp("close").over(frame(w, n))).alias(f"rolling_std_{n}"))
    return cols


def _mean_std(w: WindowSpec, n: int):
    return (full(n, F.avg("close").over(frame(w, n))), full(n, F.stddev_samp("close").over(frame(w, n))))


def bollinger_columns(w: WindowSpec, n: int = S.BOLLINGER_WINDOW, width: float = S.BOLLINGER_WIDTH) -> list[Column]:
    m, s = _mean_std(w, n)
    upper, lower = m + F.lit(width) * s, m - F.lit(width) * s
    return [m.alias("bollinger_middle"), upper.alias("bollinger_upper"), lower.alias("bollinger_lower"),
            ratio(upper - lower, m).alias("bollinger_bandwidth")]


def channel_columns(w: WindowSpec, windows=S.CHANNEL_WINDOWS) -> list[Column]:
    cols = []
    for n in windows:
        hi = full(n, F.max("high").over(frame(w, n)))
        lo = full(n, F.min("low").over(frame(w, n)))
        cols.append(ratio(F.col("close") - hi, hi).alias(f"distance_high_{n}"))
        cols.append(ratio(F.col("close") - lo, lo).alias(f"distance_low_{n}"))
    return cols


def zscore_columns(w: WindowSpec, n: int = S.ZSCORE_WINDOW) -> list[Column]:
    m, s = _mean_std(w, n)
    return [ratio(F.col("close") - m, s).alias(f"zscore_{n}")]


def momentum_columns(w: WindowSpec, periods=S.MOMENTUM_PERIODS) -> list[Column]:
    return [(F.col("close") - F.lag("close", n).over(w)).alias(f"momentum_{n}") for n in periods]


def true_range_column(w: WindowSpec) -> Column:
    """Greatest of high - low, |high - prev close|, |low - prev close|; the first
    row has no previous close and gives high - low."""
    prev = F.lag("close", 1).over(w)
    return F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev),
                      F.abs(F.col("low") - prev)).alias("true_range")


def close_delta_column(w: WindowSpec) -> Column:
    return (F.col("close") - F.lag("close", 1).over(w)).alias("close_delta")


def label_column(w: WindowSpec) -> Column:
    """Next row's close over this close, minus one; null on the last row."""
    return ratio_minus_one(F.lead("close", 1).over(w), F.col("close")).alias(S.LABEL_COLUMN)


def calendar_columns(ts: str = "ts") -> list[Column]:
    d = utc_weekday(ts).cast("double")
    m = utc_month(ts).cast("double")
    two_pi = 2 * math.pi
    return [F.sin(F.lit(two_pi) * d / 7).alias("dayofweek_sin"), F.cos(F.lit(two_pi) * d / 7).alias("dayofweek_cos"),
            F.sin(F.lit(two_pi) * m / 12).alias("month_sin"), F.cos(F.lit(two_pi) * m / 12).alias("month_cos")]


def offset_columns(w: WindowSpec, include_target: bool = True) -> list[Column]:
    """The window columns that read single earlier or later rows (cheap
    offset frames): lags, returns, momentum, true range, close change and,
    with ``include_target``, the label."""
    cols = lag_columns(w) + return_columns(w) + momentum_columns(w)
    cols += [true_range_column(w), close_delta_column(w)]
    if include_target:
        cols.append(label_column(w))
    return cols
