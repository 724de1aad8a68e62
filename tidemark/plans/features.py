"""The feature frame: every clean bar with its 59 model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import settings as S
from tidemark.functions import finite_or_null
from tidemark.operators import indicators as I
from tidemark.operators.clean import is_tradable, number_bars
from tidemark.operators.context import attach_context, context_series, market_of, volatility_of
from tidemark.operators.layout import (CHUNK, DEFAULT_LAYOUT, SERIES_ROWS, SeriesLayout, bounded_windows, chunk_window,
                                      long_series, with_chunks)
from tidemark.session import compile_wide_rows, join_small
from tidemark.operators.recent import recent_bars
from tidemark.operators.recurrences import add_recurrences, chunk_start_states

KEY_COLUMNS = ("symbol", "seq", "ts")
NEXT_TS = "next_ts"


def recurrence_starts(numbered: DataFrame, stats: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT):
    """Carried start states for series longer than one chunk, or None when
    every series fits in one chunk (read from the small numbering stats)."""
    long = long_series(stats, layout).select("symbol")
    if long.limit(1).count() == 0:
        return None
    return chunk_start_states(join_small(numbered, long, on="symbol"), ["symbol"], "seq", layout)


def indicator_frame(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, include_target: bool = True,
                    numbered: DataFrame | None = None, stats: DataFrame | None = None,
                    keep_next_ts: bool = False) -> DataFrame:
    """Clean bars with every per-symbol indicator (no context, no calendar).
    Also carries ``true_range`` and, with ``keep_next_ts``, the time of the
    bar that gives the label.  One shuffle by (symbol, chunk) serves the
    offset windows and the grouped pass of rolling frames and recurrences."""
    if numbered is None:
        numbered, stats = number_bars(bars, layout, with_stats=True)
    lookahead = 1 if include_target else 0
    chunked = with_chunks(numbered, "seq", S.MAX_LOOKBACK, layout, lookahead)
    w = chunk_window(["symbol"], "seq")
    windowed = chunked.select("*", *I.offset_columns(w, include_target), *([F.lead("ts", 1).over(w).alias(NEXT_TS)] if keep_next_ts else []))
    starts = recurrence_starts(numbered, stats, layout)
    out = add_recurrences(windowed, starts, ["symbol"], "seq", rolling=True, layout=layout)
    return out.drop(CHUNK, "close_delta")


def build_features(bars: DataFrame, include_target: bool = True, layout: SeriesLayout = DEFAULT_LAYOUT,
                   keep_match_ts: bool = False, only_tradable: bool = False,
                   keep_next_ts: bool = False, extra=()) -> DataFrame:
    """symbol, seq, ts, the 59 features in model order and, with
    ``include_target``, target_return.  Context symbols stay in the output
    unless ``only_tradable`` (they still feed the context series);
    ``keep_next_ts`` adds next_ts, the time of the bar that target_return looks
    ahead to; ``extra`` names further numeric columns of ``bars`` to carry along.
    Non-finite values come out as null."""
    compile_wide_rows(bars.sparkSession)
    numbered, stats = number_bars(bars, layout, True, extra)
    if only_tradable:
        numbered = numbered.filter(is_tradable("symbol"))
    ind = indicator_frame(bars, layout, include_target, numbered=numbered, stats=stats, keep_next_ts=keep_next_ts)
    return with_context(ind, bars, layout, include_target, keep_match_ts, keep_next_ts, extra)


def with_context(indicators: DataFrame, bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, include_target: bool = False,
                 keep_match_ts: bool = False, keep_next_ts: bool = False, extra=()) -> DataFrame:
    """Completes rows of per-symbol indicators to feature rows: market and
    volatility context from ``bars`` as of each row's time, and the calendar."""
    series = context_series(bars, layout)
    ctx = attach_context(indicators, market_of(series), volatility_of(series), keep_match_ts)
    ctx = ctx.select("*", *I.calendar_columns("ts"))
    cols = [F.col(c) for c in KEY_COLUMNS]
    cols += [finite_or_null(F.col(c).cast("double")).alias(c) for c in (*S.FEATURE_COLUMNS, *extra)]
    if include_target:
        cols.append(finite_or_null(S.LABEL_COLUMN).alias(S.LABEL_COLUMN))
    if keep_match_ts:
        cols += [F.col("market_ts"), F.col("vix_ts")]
    if keep_next_ts:
        cols.append(F.col(NEXT_TS))
    return ctx.select(*cols)


def latest_features(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, extra=()) -> DataFrame:
    """The features of each tradable symbol's last clean bar, computed from the
    recent end of its series; context and calendar are attached to these rows
    only."""
    recent, skipped = recent_bars(bars.filter(is_tradable("symbol")), extra=extra)
    numbered, stats = number_bars(recent, layout, True, extra)
    ind = indicator_frame(recent, layout, include_target=False, numbered=numbered, stats=stats)
    ind = join_small(ind.filter(F.col("seq") == F.col(SERIES_ROWS)), skipped, on="symbol")
    return with_context(ind.withColumn("seq", F.col("seq") + F.col("skipped")), bars, layout, extra=extra)


def latest_feature_rows(features: DataFrame) -> DataFrame:
    """Each symbol's last feature row (greatest seq).  Row numbering plans a
    per-partition top-1 before the shuffle, so each task sends one row per
    symbol."""
    w = Window.partitionBy("symbol").orderBy(F.col("seq").desc())
    return features.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def labelled_rows(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, with_return: bool = False) -> DataFrame:
    """Keys (symbol, seq, ts) and target_return of the training rows: clean
    bars of tradable symbols whose label exists.  Needs only a one-row look
    back and ahead, so it skips the full feature frame."""
    numbered = number_bars(bars, layout).filter(is_tradable("symbol"))

    def cols(w):
        out = [I.label_column(w)]
        if with_return:
            out += I.return_columns(w, (1,))
        return out

    d = bounded_windows(numbered, ["symbol"], "seq", 1 if with_return else 0, cols, layout, lookahead=1)
    keep = ["symbol", "seq", "ts", S.LABEL_COLUMN] + (["return_1"] if with_return else [])
    d = d.select(*keep).withColumn(S.LABEL_COLUMN, finite_or_null(S.LABEL_COLUMN))
    if with_return:
        d = d.withColumn("return_1", finite_or_null("return_1"))
    return d.filter(F.col(S.LABEL_COLUMN).isNotNull())
