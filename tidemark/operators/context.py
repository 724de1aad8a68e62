"""Market and volatility context: pooled index series and the keyless
backward as-of join that attaches them to every bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import settings as S
from tidemark.functions import micros, ratio_minus_one
from tidemark.operators.clean import clean_rows, role_of
from tidemark.operators.layout import DEFAULT_LAYOUT, SeriesLayout, bounded_windows, number_series
from tidemark.session import join_small, materialize

_SERIES_KEY = "_series"


def context_series(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Both pooled context series in one pass, keyed by ``_series`` ('index'
    or 'volatility'): one row per distinct time among the clean bars of the
    role's symbols, supplied by the row greatest by (symbol, open, high, low,
    close, volume).  Carries ts, source_symbol, close, return_1, return_5 (on
    the pooled series) and _next_ts (the series' next time, null on the last
    row).

    A series holds one row per context time, so the result is small; it is
    written to the checkpoint folder once and later uses read that copy."""
    rows = clean_rows(bars).filter(F.col("symbol").isin(*S.CONTEXT_SYMBOLS))
    rows = rows.withColumn(_SERIES_KEY, role_of("symbol"))
    best = rows.groupBy(_SERIES_KEY, "ts").agg(F.max(F.struct("symbol", *S.BAR_COLUMNS)).alias("_best"))
    series = best.select(_SERIES_KEY, "ts", F.col("_best.symbol").alias("source_symbol"),
                         F.col("_best.close").alias("close"))
    numbered = number_series(series, [_SERIES_KEY], ["ts"], micros("ts"), "_rseq", layout)
    periods = S.CONTEXT_RETURN_PERIODS

    def cols(w):
        out = [ratio_minus_one(F.col("close"), F.lag("close", n).over(w)).alias(f"return_{n}") for n in periods]
        return out + [F.lead("ts", 1).over(w).alias("_next_ts")]

    out = bounded_windows(numbered, [_SERIES_KEY], "_rseq", max(periods), cols, layout, lookahead=1)
    return materialize(out.select(_SERIES_KEY, "ts", "source_symbol", "close",
                                  *[f"return_{n}" for n in periods], "_next_ts"))


def market_of(series: DataFrame) -> DataFrame:
    """The market index series: ts, source_symbol, close, market_return_1/5
    (and the internal _next_ts)."""
    s = series.filter(F.col(_SERIES_KEY) == "index")
    return s.select("ts", "source_symbol", "close", F.col("return_1").alias("market_return_1"),
                    F.col("return_5").alias("market_return_5"), "_next_ts")


def volatility_of(series: DataFrame) -> DataFrame:
    """The volatility series: ts, source_symbol, vix_close, vix_return_1/5
    (and the internal _next_ts)."""
    s = series.filter(F.col(_SERIES_KEY) == "volatility")
    return s.select("ts", "source_symbol", F.col("close").alias("vix_close"),
                    F.col("return_1").alias("vix_return_1"), F.col("return_5").alias("vix_return_5"), "_next_ts")


def market_series(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Pooled market index series of the stored bars."""
    return market_of(context_series(bars, layout))


def volatility_series(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Pooled volatility series of the stored bars."""
    return volatility_of(context_series(bars, layout))


def asof_join(left: DataFrame, right: DataFrame, right_ts_name: str, left_ts: str = "ts") -> DataFrame:
    """Left backward as-of join on time alone: each left row gets the right row
    with the greatest ``ts`` <= its time (no key, no tolerance), or nulls.
    ``right`` has one row per ``ts`` and its next time in ``_next_ts`` (as the
    pooled series give).

    Each right row is valid in [ts, _next_ts).  Time is cut into slots as long
    as the mean distance of right rows, and a right row is listed under every
    slot it is valid in: at most two listings per right row altogether, however
    dense or patchy they are.  So the join is an equi-join on the slot plus a
    check of the few right rows listed there, with exactly one match per left
    row and no nested loop.  The right rows' ``ts`` comes out as
    ``right_ts_name``."""
    first, last, rows = right.agg(F.min(micros("ts")), F.max(micros("ts")), F.count("*")).first()
    width = max(1, (last - first) // rows) if rows else 1

    def slot(at):  # times after the last right row share its slot
        return F.floor((F.least(at, F.lit(last)) - F.lit(first)) / width).cast("long")

    keep = [c for c in right.columns if c not in ("ts", "_next_ts")]
    until = F.coalesce(micros("_next_ts") - 1, F.lit(last))
    listed = right.select(F.col("ts").alias(right_ts_name), "_next_ts", *keep,
                          F.explode(F.sequence(slot(micros("ts")), slot(until))).alias("_slot"))
    l = left.withColumn("_slot", slot(micros(left_ts))).alias("_l")
    r = listed.alias("_r")
    cond = ((F.col("_l._slot") == F.col("_r._slot"))
            & (F.col(f"_l.{left_ts}") >= F.col(f"_r.{right_ts_name}"))
            & (F.col("_r._next_ts").isNull() | (F.col(f"_l.{left_ts}") < F.col("_r._next_ts"))))
    joined = join_small(l, r, on=cond, how="left")
    return joined.select("_l.*", *[F.col(f"_r.`{c}`") for c in [right_ts_name] + keep]).drop("_slot")


def attach_context(bars_numbered: DataFrame, market: DataFrame, volatility: DataFrame,
                   keep_match_ts: bool = False) -> DataFrame:
    """Adds market_return_1/5, vix_return_1/5 and vix_close as of each row's ts.
    A matched null stays null; no match gives null; a wholly empty series gives
    0.0 on every row."""
    out = bars_numbered
    for series, ts_name, cols in ((market, "market_ts", S.MARKET_COLUMNS),
                                  (volatility, "vix_ts", S.VOLATILITY_COLUMNS)):
        if series.isEmpty():
            out = out.withColumns({c: F.lit(0.0) for c in cols})
            if keep_match_ts:
                out = out.withColumn(ts_name, F.lit(None).cast("timestamp"))
        else:
            out = asof_join(out, series.select("ts", "_next_ts", *cols), ts_name)
            if not keep_match_ts:
                out = out.drop(ts_name)
    return out
