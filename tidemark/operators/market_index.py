"""A chained market index: every return compares an instrument with itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import settings as S
from tidemark.functions import micros
from tidemark.operators.clean import clean_rows
from tidemark.operators.layout import DEFAULT_LAYOUT, SeriesLayout, bounded_windows, number_series

START_LEVEL = 100.0


def chained_index(bars: DataFrame, symbols=S.INDEX_SYMBOLS, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per time at which one of ``symbols`` has a clean bar with a
    positive close: ts, source_symbol, level, market_return_1 and
    market_return_5.

    The level moves by the return of the source since the previous row.  The
    source is the greatest symbol with a bar at both times; without one the
    level stays.  So a switch of instruments makes no jump."""
    rows = clean_rows(bars).filter(F.col("symbol").isin(*symbols) & (F.col("close") > 0))
    best = rows.groupBy("ts", "symbol").agg(F.max(F.struct(*S.BAR_COLUMNS)).alias("_bar"))
    # At most one entry per index symbol.
    times = best.groupBy("ts").agg(F.map_from_entries(F.collect_list(F.struct("symbol", "_bar.close"))).alias("_closes"))
    numbered = number_series(times.withColumn("_all", F.lit(0)), ["_all"], ["ts"], micros("ts"), "_place", layout)
    moves = bounded_windows(numbered, ["_all"], "_place", 1, lambda w: [F.lag("_closes", 1).over(w).alias("_earlier")], layout)

    shared = F.array_intersect(F.map_keys("_closes"), F.map_keys("_earlier"))
    moves = moves.withColumn("source_symbol", F.array_max(shared))
    ratio = F.try_element_at("_closes", F.col("source_symbol")) / F.try_element_at("_earlier", F.col("source_symbol"))
    moves = moves.select("_all", "_place", "series_rows", "ts", "source_symbol", F.coalesce(F.ln(ratio), F.lit(0.0)).alias("_move"),
                         F.floor((F.col("_place") - 1) / layout.chunk_rows).alias("_part"))

    # Running sums inside parts of the series, each moved on by the parts before it.
    parts = moves.groupBy("_part").agg(F.sum("_move").alias("_total"))
    before = F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_part", F.coalesce(before, F.lit(0.0)).alias("_before"))
    upto = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    levels = moves.withColumn("_sum", F.sum("_move").over(upto)).join(parts, "_part").withColumn("_sum", F.col("_sum") + F.col("_before"))

    def returns(w):
        return [F.expm1(F.col("_sum") - F.lag("_sum", n).over(w)).alias(f"market_return_{n}") for n in S.CONTEXT_RETURN_PERIODS]

    out = bounded_windows(levels.drop("_part", "_before"), ["_all"], "_place", max(S.CONTEXT_RETURN_PERIODS), returns, layout)
    return out.select("ts", "source_symbol", (START_LEVEL * F.exp("_sum")).alias("level"),
                      *[f"market_return_{n}" for n in S.CONTEXT_RETURN_PERIODS])
