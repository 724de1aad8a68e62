"""Exact rolling-frame statistics of series, in NumPy, at a cost per row that
doesn't depend on the frame length.

Spark's sliding row frames re-aggregate the whole frame for every row.  Here a
series is cut into blocks as long as the frame.  A frame then consists of the
end of one block and the start of the next, so running sums and extremes from
each block edge, backward and forward, give every frame in one step.  Values are
taken relative to the one at the edge, which lies in the frame: equal values
deviate by exactly 0, and large price levels cost no digits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tidemark import settings as S
from tidemark.operators.layout import CHUNK, DEFAULT_LAYOUT, HALO, SeriesLayout, with_chunks


def _frames(x: np.ndarray, n: int, stats: tuple[str, ...]) -> dict[str, np.ndarray]:
    """The asked ``stats`` (mean and std together, max, min) of the last ``n`` values; NaN before a full frame."""
    out = {k: np.full(len(x), np.nan) for k in stats}
    if len(x) < n:
        return out
    blocks = np.concatenate([x, np.full(-len(x) % n, x[-1])]).reshape(-1, n)
    starts = np.arange(len(x) - n + 1)
    inside = starts % n > 0  # frames that begin inside a block and end in the next

    def joined(forward, backward, combine):
        found = forward.ravel()[starts + n - 1]
        found[inside] = combine(found[inside], backward.ravel()[starts[inside]])
        return found

    back = lambda a, run: run(a[:, ::-1], axis=1)[:, ::-1]
    if "mean" in stats or "std" in stats:
        after = blocks - blocks[:, :1]
        before = blocks - np.append(blocks[1:, 0], 0.0)[:, None]
        total = joined(np.cumsum(after, axis=1), back(before, np.cumsum), np.add)
        edge = blocks[(starts + n - 1) // n, 0]
        if "mean" in stats:
            out["mean"][n - 1:] = edge + total / n
        if "std" in stats:
            squares = joined(np.cumsum(after**2, axis=1), back(before**2, np.cumsum), np.add)
            out["std"][n - 1:] = np.sqrt(np.maximum(squares - total**2 / n, 0.0) / (n - 1))
    for name, extreme in (("max", np.maximum), ("min", np.minimum)):
        if name in stats:
            out[name][n - 1:] = joined(extreme.accumulate(blocks, axis=1), back(blocks, extreme.accumulate), extreme)
    return out


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(b != 0, a / b, np.nan)


def rolling_columns(close: np.ndarray, high: np.ndarray, low: np.ndarray, seq: np.ndarray) -> dict[str, np.ndarray]:
    """Rolling means and sample deviations, Bollinger bands, channel distances
    and the z-score for rows in series order; a value exists only where a
    full frame of n rows ends (seq >= n)."""
    res = {}
    stats = {}
    for n in S.ROLLING_WINDOWS:
        f = _frames(close, n, ("mean", "std"))
        full = seq >= n
        stats[n] = (np.where(full, f["mean"], np.nan), np.where(full, f["std"], np.nan))
        res[f"rolling_mean_{n}"], res[f"rolling_std_{n}"] = stats[n]
    m, s = stats[S.BOLLINGER_WINDOW]
    upper, lower = m + S.BOLLINGER_WIDTH * s, m - S.BOLLINGER_WIDTH * s
    res.update({"bollinger_middle": m, "bollinger_upper": upper, "bollinger_lower": lower,
                "bollinger_bandwidth": _ratio(upper - lower, m)})
    for n in S.CHANNEL_WINDOWS:
        full = seq >= n
        hi = np.where(full, _frames(high, n, ("max",))["max"], np.nan)
        lo = np.where(full, _frames(low, n, ("min",))["min"], np.nan)
        res[f"distance_high_{n}"] = _ratio(close - hi, hi)
        res[f"distance_low_{n}"] = _ratio(close - lo, lo)
    zm, zs = stats[S.ZSCORE_WINDOW]
    res[f"zscore_{S.ZSCORE_WINDOW}"] = _ratio(close - zm, zs)
    return res


ROLLING_OUTPUTS = tuple(
    [f"rolling_{k}_{n}" for n in S.ROLLING_WINDOWS for k in ("mean", "std")]
    + ["bollinger_middle", "bollinger_upper", "bollinger_lower", "bollinger_bandwidth"]
    + [f"distance_{k}_{n}" for n in S.CHANNEL_WINDOWS for k in ("high", "low")]
    + [f"zscore_{S.ZSCORE_WINDOW}"]
)


def rolling_frame(numbered: DataFrame, names: list[str], layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``numbered`` clean bars (symbol, seq, ts, prices, series_rows) with the
    named rolling statistics, chunk by chunk."""
    rows = numbered.select("symbol", "seq", "ts", "high", "low", "close", "series_rows")
    chunked = with_chunks(rows, "seq", S.MAX_LOOKBACK, layout).drop("series_rows")
    schema = StructType([StructField("symbol", StringType()), StructField("seq", LongType()), StructField("ts", TimestampType()),
                         StructField("close", DoubleType()), *(StructField(n, DoubleType()) for n in names)])

    def run(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("seq")
        found = rolling_columns(*(bars[c].to_numpy(float) for c in ("close", "high", "low")), bars["seq"].to_numpy())
        return bars.assign(**{n: found[n] for n in names})[~bars[HALO].to_numpy(bool)][schema.names]

    out = chunked.groupBy("symbol", CHUNK).applyInPandas(run, schema)
    return out.select("symbol", "seq", "ts", "close", *[F.when(~F.isnan(n), F.col(n)).alias(n) for n in names])
