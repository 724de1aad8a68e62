"""Reports over the stored bars: quality, duplicates, roles, marks, daily
completeness, context coverage and feature gaps.  All are aggregations with
map-side partial aggregation, so a hot symbol never lands whole in a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import settings as S
from tidemark.functions import berlin_text, finite, utc_date
from tidemark.operators.clean import clean_rows, is_clean, is_tradable, role_of


def bar_quality(bars: DataFrame) -> DataFrame:
    """Per symbol, rows by the first defect that keeps them out of features:
    missing_ts, bad_price, missing_volume, else clean; plus zero_close and
    inverted (high < low) among clean rows."""
    prices_ok = finite("open") & finite("high") & finite("low") & finite("close")
    cls = (F.when(F.col("ts").isNull(), F.lit(1))
           .when(~prices_ok, F.lit(2))
           .when(~finite("volume"), F.lit(3))
           .otherwise(F.lit(0)))
    d = bars.withColumn("_cls", cls)
    clean = F.col("_cls") == 0

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("long")

    return d.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("_cls") == 1).alias("missing_ts"),
        n(F.col("_cls") == 2).alias("bad_price"),
        n(F.col("_cls") == 3).alias("missing_volume"),
        n(clean).alias("clean_rows"),
        n(clean & (F.col("close") == 0)).alias("zero_close"),
        n(clean & (F.col("high") < F.col("low"))).alias("inverted"),
    )


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """(symbol, ts) pairs stored more than once: copies, distinct value tuples
    (nulls equal nulls, NaN equals NaN; loaded_at ignored), first and last load."""
    d = bars.filter(F.col("ts").isNotNull())
    out = d.groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*S.BAR_COLUMNS)).alias("variants"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return out.filter(F.col("copies") >= 2).select(
        "symbol", "ts", F.col("copies").cast("long"), F.col("variants").cast("long"), "first_loaded", "last_loaded")


def symbol_roles(bars: DataFrame) -> DataFrame:
    """Every stored symbol with its role and row count."""
    return bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows")).select(
        "symbol", role_of("symbol").alias("role"), F.col("rows").cast("long"))


def distinct_symbols(bars: DataFrame) -> DataFrame:
    """Distinct non-null symbols with their first and last non-null time."""
    return (bars.filter(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def last_quote(bars: DataFrame) -> DataFrame:
    """Each symbol's last clean bar (greatest in series order): its time and
    close.  Rows failing cleaning never supply the quote."""
    best = clean_rows(bars).groupBy("symbol").agg(F.max(F.struct("ts", *S.BAR_COLUMNS)).alias("_b"))
    return best.select("symbol", F.col("_b.ts").alias("last_ts"), F.col("_b.close").alias("last_close"))


def high_water_marks(bars: DataFrame) -> DataFrame:
    """Latest stored time per symbol (whatever the prices) and its count of
    timed rows; symbols without a time are absent."""
    return (bars.filter(F.col("ts").isNotNull()).groupBy("symbol")
            .agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).cast("long").alias("rows")))


def daily_bar_counts(bars: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC day of the stored times: rows, clean rows, distinct symbols and
    rows loaded more than ``late_after_hours`` after their time."""
    d = bars.filter(F.col("ts").isNotNull()).withColumn("day", utc_date("ts"))
    late = F.unix_micros("loaded_at") - F.unix_micros("ts") > F.lit(late_after_hours * 3_600_000_000)
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_clean(), F.lit(1))).alias("clean_rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    ).select("day", *[F.col(c).cast("long") for c in ("rows", "clean_rows", "symbols", "late_rows")])


def daily_active_symbols_approx(bars: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols with a clean bar per UTC day (HyperLogLog++,
    relative standard deviation ``relative_sd``)."""
    d = clean_rows(bars).withColumn("day", utc_date("ts"))
    return d.groupBy("day").agg(F.approx_count_distinct("symbol", relative_sd).cast("long").alias("symbols_est"))


def local_bar_times(bars: DataFrame) -> DataFrame:
    """Every distinct (symbol, ts) with its Europe/Berlin wall time and offset."""
    d = bars.filter(F.col("ts").isNotNull()).select("symbol", "ts").distinct()
    return d.withColumn("local_time", berlin_text("ts"))


def return_quantiles_approx(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tradable symbol: exact count n of non-null return_1 and approximate
    5%, 50% and 95% quantiles (rank error at most n / ``accuracy``)."""
    d = returns.filter(is_tradable("symbol") & F.col("return_1").isNotNull())
    q = F.percentile_approx("return_1", [0.05, 0.5, 0.95], accuracy)
    out = d.groupBy("symbol").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return out.select("symbol", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))


def context_coverage(matched: DataFrame) -> DataFrame:
    """Per symbol: clean bars, how many found market and volatility rows, and
    the greatest staleness of those matches in whole seconds."""
    def lag_s(col):
        return F.max(F.floor((F.unix_micros("ts") - F.unix_micros(col)) / 1_000_000)).cast("long")

    return matched.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("bars"),
        F.count("market_ts").cast("long").alias("market_matched"),
        F.count("vix_ts").cast("long").alias("vix_matched"),
        lag_s("market_ts").alias("max_market_lag_s"),
        lag_s("vix_ts").alias("max_vix_lag_s"),
    )


def feature_null_profile(features: DataFrame) -> DataFrame:
    """One row per model feature: its position, the row count and its nulls."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(S.FEATURE_COLUMNS)]
    totals = features.agg(*aggs)
    pairs = ", ".join(f"'{c}', {i + 1}, _n{i}" for i, c in enumerate(S.FEATURE_COLUMNS))
    return totals.selectExpr(f"stack({len(S.FEATURE_COLUMNS)}, {pairs}) as (feature, position, nulls)", "_rows").select(
        "feature", F.col("position").cast("int"), F.col("_rows").cast("long").alias("rows"),
        F.col("nulls").cast("long"))
