"""Cleaning and numbering of stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark import settings as S
from tidemark.functions import finite, micros
from tidemark.operators.layout import DEFAULT_LAYOUT, SeriesLayout, number_series

CLEAN_COLUMNS = ("symbol", "seq", "ts") + S.BAR_COLUMNS


def is_clean(df: DataFrame | None = None):
    """Bars fit for features: symbol, ts and all of OHLCV present and finite."""
    cond = F.col("symbol").isNotNull() & F.col("ts").isNotNull()
    for c in S.BAR_COLUMNS:
        cond = cond & finite(c)
    return cond


def extra_columns(bars: DataFrame) -> list[str]:
    """Further numeric columns of a bar table, which can serve as model inputs
    beside the computed features; those named like a feature don't count."""
    known = {*S.FEATURE_COLUMNS, "seq", S.LABEL_COLUMN}
    return [f.name for f in bars.schema if isinstance(f.dataType, NumericType) and f.name not in known]


def clean_rows(bars: DataFrame, extra=()) -> DataFrame:
    """The clean bars, unnumbered: (symbol, ts, open, high, low, close, volume)
    and the named ``extra`` columns, which may be null."""
    return bars.select("symbol", "ts", *S.BAR_COLUMNS, *[F.col(c).cast("double").alias(c) for c in extra]).filter(is_clean())


def number_bars(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, with_stats: bool = False, extra=()):
    """Clean bars with ``seq``, the 1-based position in the symbol's series
    ordered by ts, then open, high, low, close, volume; repeated rows keep
    separate positions.  Also carries ``series_rows``.  With ``with_stats``
    returns (frame, per-symbol stats)."""
    return number_series(clean_rows(bars, extra), ["symbol"], list(S.SERIES_ORDER), micros("ts"), "seq", layout,
                         with_stats=with_stats)


def clean_bars(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per clean bar with its position: symbol, seq, ts, OHLCV."""
    return number_bars(bars, layout).select(*CLEAN_COLUMNS)


def role_of(symbol_col="symbol"):
    """'index', 'volatility' or 'tradable' by exact, case-sensitive match."""
    c = F.col(symbol_col) if isinstance(symbol_col, str) else symbol_col
    return (F.when(c.isin(*S.INDEX_SYMBOLS), F.lit("index"))
            .when(c.isin(*S.VOLATILITY_SYMBOLS), F.lit("volatility"))
            .otherwise(F.lit("tradable")))


def is_tradable(symbol_col="symbol"):
    c = F.col(symbol_col) if isinstance(symbol_col, str) else symbol_col
    return ~c.isin(*S.CONTEXT_SYMBOLS)
