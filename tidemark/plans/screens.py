"""Signal screens on the indicator frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.clean import is_tradable
from tidemark.operators.layout import DEFAULT_LAYOUT, SeriesLayout, bounded_windows


def rsi_screen(latest: DataFrame, overbought: float = 70.0, oversold: float = 30.0) -> DataFrame:
    """Tradable symbols whose latest rsi_14 is at least ``overbought`` or at
    most ``oversold``."""
    d = latest.filter(is_tradable("symbol") & F.col("rsi_14").isNotNull())
    signal = (F.when(F.col("rsi_14") >= overbought, F.lit("overbought"))
              .when(F.col("rsi_14") <= oversold, F.lit("oversold")))
    return d.select("symbol", "ts", "close", "rsi_14", signal.alias("signal")).filter(F.col("signal").isNotNull())


def bollinger_breakouts(bands: DataFrame) -> DataFrame:
    """Tradable bars closing above the upper or below the lower band."""
    d = bands.filter(is_tradable("symbol") & F.col("bollinger_upper").isNotNull()
                     & F.col("bollinger_lower").isNotNull())
    side = (F.when(F.col("close") > F.col("bollinger_upper"), F.lit("above"))
            .when(F.col("close") < F.col("bollinger_lower"), F.lit("below")))
    return d.select("symbol", "seq", "ts", "close", "bollinger_upper", "bollinger_lower",
                    side.alias("side")).filter(F.col("side").isNotNull())


def macd_crossovers(macd: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Bars where the MACD histogram changes sign against the previous row:
    'up' when p <= 0 < h, 'down' when p >= 0 > h."""
    d = bounded_windows(macd, ["symbol"], "seq", 1,
                        lambda w: [F.lag("macd_histogram", 1).over(w).alias("_prev")], layout)
    h, p = F.col("macd_histogram"), F.col("_prev")
    direction = (F.when(h.isNull() | p.isNull(), F.lit(None))
                 .when((p <= 0) & (h > 0), F.lit("up"))
                 .when((p >= 0) & (h < 0), F.lit("down")))
    return d.select("symbol", "seq", "ts", "macd", "macd_signal", "macd_histogram",
                    direction.alias("direction")).filter(F.col("direction").isNotNull())
