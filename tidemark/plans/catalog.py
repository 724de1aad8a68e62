"""Runnable jobs: each takes a session and a data folder holding the tables
(``bars``, ``quote_payloads``, ``history_lines``, ``watchlist``,
``feature_sets`` as ``<name>.parquet``) and returns a DataFrame.

Jobs that store something (bar stores, models, CSV histories) write under the
shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings as S
from tidemark.operators import indicators as I
from tidemark.operators.clean import clean_bars, is_clean, is_tradable, number_bars
from tidemark.operators.context import (asof_join, attach_context, context_series, market_of,
                                        market_series, volatility_of, volatility_series)
from tidemark.operators.layout import CHUNK, DEFAULT_LAYOUT, SERIES_ROWS, SeriesLayout, bounded_windows
from tidemark.operators.market_index import chained_index
from tidemark.operators.recurrences import add_recurrences
from tidemark.operators.rolling import rolling_frame
from tidemark.plans import histories as H
from tidemark.plans import ingest as G
from tidemark.plans import monitoring as M
from tidemark.plans import reports as R
from tidemark.plans import screens as SC
from tidemark.plans import training as T
from tidemark.plans import upkeep as U
from tidemark.plans.backtest import walk_forward
from tidemark.plans.evaluation import error_bars
from tidemark.plans.features import build_features, labelled_rows, latest_features, recurrence_starts
from tidemark.session import checkpoint_root, materialize, work_dir
from tidemark.sources import histories as HS
from tidemark.sources import payloads as P
from tidemark.sources.tables import read_bars, read_if_present, read_table, table_path, validate_bars_table

KEYS = ["symbol", "seq", "ts"]
MACD_COLUMNS = ["macd", "macd_signal", "macd_histogram"]


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars, after the table check (absent, empty or missing a
    required column stops the job)."""
    return read_bars(spark, table_path(data_dir, "bars"))


# ---------------------------------------------------------------- bar reports

def clean_bars_job(spark, data_dir):
    """Clean bars with their position in the symbol's series."""
    return (clean_bars(_bars(spark, data_dir)))


def bar_quality_report_job(spark, data_dir):
    """Per symbol, stored bars by the defect that keeps them out of features."""
    return R.bar_quality(_bars(spark, data_dir))


def duplicate_bar_report_job(spark, data_dir):
    """Bar times stored more than once per symbol, and whether copies agree."""
    return R.duplicate_bars(_bars(spark, data_dir))


def symbol_roles_job(spark, data_dir):
    """Every stored symbol as index, volatility or tradable."""
    return R.symbol_roles(_bars(spark, data_dir))


def distinct_symbols_job(spark, data_dir):
    """Distinct stored symbols with their first and last bar time."""
    return R.distinct_symbols(_bars(spark, data_dir))


def last_quote_job(spark, data_dir):
    """Each symbol's latest clean close and its time."""
    return (R.last_quote(_bars(spark, data_dir)))


def validate_bars_job(spark, data_dir):
    """Whether the stored bar table exists, has rows and every required column."""
    return validate_bars_table(spark, table_path(data_dir, "bars"))


def high_water_marks_job(spark, data_dir):
    """Latest stored bar time and timed row count per symbol."""
    return R.high_water_marks(_bars(spark, data_dir))


def daily_bar_counts_job(spark, data_dir):
    """Stored, clean and late bars and active symbols per UTC day."""
    return R.daily_bar_counts(_bars(spark, data_dir))


def daily_active_symbols_approx_job(spark, data_dir):
    """Approximate distinct symbols with a clean bar per UTC day."""
    return R.daily_active_symbols_approx(_bars(spark, data_dir))


def local_bar_times_job(spark, data_dir):
    """Every stored bar instant as Europe/Berlin wall time with its offset."""
    return R.local_bar_times(_bars(spark, data_dir))


# ------------------------------------------------------- per-symbol indicators

def _windowed(bars: DataFrame, columns, lookback: int, names, lookahead: int = 0,
              layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    d = bounded_windows(number_bars(bars, layout), ["symbol"], "seq", lookback, columns, layout,
                        lookahead=lookahead)
    return (d.select(*KEYS, *names))


def close_lags_job(spark, data_dir):
    """Closes 1, 2, 3, 5, 10, 20 and 50 rows earlier."""
    names = [f"close_lag_{n}" for n in S.LAG_PERIODS]
    return _windowed(_bars(spark, data_dir), I.lag_columns, max(S.LAG_PERIODS), names)


def bar_returns_job(spark, data_dir):
    """Fractional returns over 1, 5, 10 and 20 rows."""
    names = [f"return_{n}" for n in S.RETURN_PERIODS]
    return _windowed(_bars(spark, data_dir), I.return_columns, max(S.RETURN_PERIODS), names)


def rolling_close_stats_job(spark, data_dir):
    """Rolling mean and sample deviation of the last 5 to 200 closes."""
    names = [f"rolling_{k}_{n}" for n in S.ROLLING_WINDOWS for k in ("mean", "std")]
    return rolling_frame(number_bars(_bars(spark, data_dir)), names).drop("close")


def bollinger_bands_job(spark, data_dir):
    """20-row Bollinger middle, upper, lower bands and bandwidth."""
    names = ["bollinger_middle", "bollinger_upper", "bollinger_lower", "bollinger_bandwidth"]
    return rolling_frame(number_bars(_bars(spark, data_dir)), names).drop("close")


def channel_distance_job(spark, data_dir):
    """Distance from the highest high and lowest low of 20 and 50 rows."""
    names = [f"distance_{k}_{n}" for n in S.CHANNEL_WINDOWS for k in ("high", "low")]
    return rolling_frame(number_bars(_bars(spark, data_dir)), names).drop("close")


def close_zscore_job(spark, data_dir):
    """Z-score of the close against its last 20 closes."""
    return rolling_frame(number_bars(_bars(spark, data_dir)), [f"zscore_{S.ZSCORE_WINDOW}"]).drop("close")


def price_momentum_job(spark, data_dir):
    """Absolute close change over 5, 10 and 20 rows."""
    names = [f"momentum_{n}" for n in S.MOMENTUM_PERIODS]
    return _windowed(_bars(spark, data_dir), I.momentum_columns, max(S.MOMENTUM_PERIODS), names)


def next_bar_return_job(spark, data_dir):
    """The label: return from this close to the next row's close."""
    return _windowed(_bars(spark, data_dir), lambda w: [I.label_column(w)], 0, [S.LABEL_COLUMN], lookahead=1)


def calendar_cycles_job(spark, data_dir):
    """Sine and cosine of the UTC weekday and month."""
    d = clean_bars(_bars(spark, data_dir))
    return (d.select(*KEYS, *I.calendar_columns("ts")))


def recurrence_frame(bars: DataFrame, names, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Keys, series_rows and true_range of clean bars, with the named exponentially
    smoothed indicators."""
    numbered, stats = number_bars(bars, layout, with_stats=True)
    windowed = bounded_windows(numbered, ["symbol"], "seq", 1,
                               lambda w: [I.true_range_column(w), I.close_delta_column(w)], layout, keep_chunk=True)
    windowed = windowed.select(*KEYS, SERIES_ROWS, CHUNK, "close", "close_delta", "true_range")
    starts = recurrence_starts(numbered, stats, layout)
    return add_recurrences(windowed, starts, ["symbol"], "seq", layout=layout, outputs=names).drop(CHUNK, "close", "close_delta")


def close_ema_job(spark, data_dir):
    """EMAs of close with spans 12, 26 and 50."""
    names = [f"ema_{n}" for n in S.EMA_SPANS]
    return recurrence_frame(_bars(spark, data_dir), names).select(*KEYS, *names)


def rsi_job(spark, data_dir):
    """Relative strength index over 7, 14 and 21 rows."""
    names = [f"rsi_{n}" for n in S.RSI_PERIODS]
    return recurrence_frame(_bars(spark, data_dir), names).select(*KEYS, *names)


def macd_job(spark, data_dir):
    """MACD line, signal and histogram (12, 26, 9)."""
    return recurrence_frame(_bars(spark, data_dir), MACD_COLUMNS).select(*KEYS, *MACD_COLUMNS)


def average_true_range_job(spark, data_dir):
    """True range and its 14-row smoothed average."""
    names = [f"atr_{S.ATR_PERIOD}"]
    return recurrence_frame(_bars(spark, data_dir), names).select(*KEYS, "true_range", *names)


def macd_crossovers_job(spark, data_dir):
    """Bars where the MACD line crosses its signal line."""
    return SC.macd_crossovers(recurrence_frame(_bars(spark, data_dir), MACD_COLUMNS).drop("true_range"))


def bollinger_breakouts_job(spark, data_dir):
    """Tradable bars closing outside their 20-row Bollinger bands."""
    bars = _bars(spark, data_dir)
    numbered = number_bars(bars).filter(is_tradable("symbol"))
    return SC.bollinger_breakouts(rolling_frame(numbered, ["bollinger_middle", "bollinger_upper", "bollinger_lower"]))


# ------------------------------------------------------------------- context

def market_series_job(spark, data_dir):
    """Pooled market index series with its 1- and 5-row returns."""
    return (market_series(_bars(spark, data_dir)).drop("_next_ts"))


def chained_market_index_job(spark, data_dir):
    """A market index that a change of index symbol doesn't move."""
    return chained_index(_bars(spark, data_dir))


def volatility_series_job(spark, data_dir):
    """Pooled volatility series with its level and 1- and 5-row returns."""
    return (volatility_series(_bars(spark, data_dir)).drop("_next_ts"))


def _matched(bars: DataFrame) -> DataFrame:
    clean = clean_bars(bars).select(*KEYS)
    series = context_series(bars)
    out = asof_join(clean, market_of(series).select("ts", "_next_ts"), "market_ts")
    return asof_join(out, volatility_of(series).select("ts", "_next_ts"), "vix_ts")


def asof_context_job(spark, data_dir):
    """Each clean bar's matched market and volatility series times."""
    return _matched(_bars(spark, data_dir)).select(*KEYS, "market_ts", "vix_ts")


def context_features_job(spark, data_dir):
    """Market and volatility returns and level as of each clean bar."""
    bars = _bars(spark, data_dir)
    series = context_series(bars)
    d = attach_context(clean_bars(bars).select(*KEYS), market_of(series), volatility_of(series))
    return (d.select(*KEYS, *S.MARKET_COLUMNS, *S.VOLATILITY_COLUMNS))


def context_coverage_job(spark, data_dir):
    """Per symbol, context matches and their greatest staleness."""
    return R.context_coverage(_matched(_bars(spark, data_dir)))


# ------------------------------------------------------------ feature frame

def feature_null_profile_job(spark, data_dir):
    """Missing values per model feature before zero-filling."""
    return R.feature_null_profile(build_features(_bars(spark, data_dir), include_target=False))


def latest_indicators_job(spark, data_dir):
    """Each tradable symbol's latest clean bar with its close, one-bar return,
    20-row z-score, 14-row RSI and MACD histogram: a snapshot of where every
    series stands."""
    latest = latest_features(_bars(spark, data_dir))
    return (latest.select("symbol", "seq", "ts", "close", "return_1", "zscore_20", "rsi_14",
                                 "macd_histogram"))


def latest_rsi_screen_job(spark, data_dir):
    """Tradable symbols whose latest RSI(14) is overbought or oversold."""
    latest = latest_features(_bars(spark, data_dir))
    return (SC.rsi_screen(latest))


def return_quantiles_approx_job(spark, data_dir):
    """Approximate 5%, 50% and 95% one-bar return quantiles per tradable symbol."""
    numbered = number_bars(_bars(spark, data_dir)).filter(is_tradable("symbol"))
    d = bounded_windows(numbered, ["symbol"], "seq", 1, lambda w: I.return_columns(w, (1,)))
    return (R.return_quantiles_approx(d))


# ------------------------------------------------------------ training data

def symbol_vocabulary_job(spark, data_dir):
    """Tradable symbols that get a model flag, in flag order."""
    return T.vocabulary(labelled_rows(_bars(spark, data_dir)))


def training_feature_list_job(spark, data_dir):
    """The ordered model inputs training stores and scoring rebuilds."""
    return T.feature_list(T.vocabulary(labelled_rows(_bars(spark, data_dir))))


def holdout_split_job(spark, data_dir):
    """Unshuffled 20% validation tail in symbol-then-time order."""
    return T.holdout_split(labelled_rows(_bars(spark, data_dir))).select(*KEYS, "is_validation")


def chronological_holdout_job(spark, data_dir):
    """Time-ordered 20% validation tail across all symbols."""
    return T.chronological_holdout(labelled_rows(_bars(spark, data_dir))).select(*KEYS, "is_validation")


def baseline_holdout_metrics_job(spark, data_dir):
    """r2 and rmse of the persistence forecast on the validation rows."""
    rows = labelled_rows(_bars(spark, data_dir), with_return=True)
    split = T.holdout_split(rows).filter(F.col("is_validation"))
    scored = split.withColumn("_pred", F.coalesce(F.col("return_1"), F.lit(0.0)))
    return (T.regression_metrics(scored, S.LABEL_COLUMN, "_pred"))


def readiness_report_job(spark, data_dir):
    """Whether the stored bars are ready for training and for scoring; an
    absent or empty table reports zeros and false flags."""
    try:
        bars = read_table(spark, data_dir, "bars")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([(0, 0, 0, 0, 0, len(S.FEATURE_COLUMNS), False, False)], READINESS_SCHEMA)
    if bars.limit(1).count() == 0:
        return spark.createDataFrame([(0, 0, 0, 0, 0, len(S.FEATURE_COLUMNS), False, False)], READINESS_SCHEMA)
    base = bars.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols")).first()
    clean = bars.filter(is_clean()).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count(F.when(is_tradable("symbol"), F.lit(1))).alias("tradable_clean")).first()
    lab = labelled_rows(bars).agg(F.count(F.lit(1)).alias("training_rows"),
                                  F.count_distinct("symbol").alias("vocabulary")).first()
    row = (base["rows"], base["symbols"], clean["clean_rows"], lab["training_rows"], lab["vocabulary"],
           len(S.FEATURE_COLUMNS) + lab["vocabulary"],
           lab["training_rows"] >= S.MIN_TRAINING_ROWS and lab["vocabulary"] >= 1,
           base["rows"] > 0 and clean["tradable_clean"] > 0)
    return spark.createDataFrame([row], READINESS_SCHEMA)


READINESS_SCHEMA = ("rows bigint, symbols bigint, clean_rows bigint, training_rows bigint, vocabulary bigint, "
                    "num_features int, ready_to_train boolean, ready_to_score boolean")


# ----------------------------------------------------------------- the model

def _files_digest(spark: SparkSession, path: str) -> str:
    """Changes with any file of a stored table, however deep in its folder."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    files, digest = p.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(p, True), hashlib.sha1()
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    for name in sorted(found):
        digest.update(name.encode())
    return digest.hexdigest()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on a data folder's bars is stored."""
    return f"{checkpoint_root(spark)}/tidemark/models/{_files_digest(spark, table_path(data_dir, 'bars'))[:16]}"


def train_forecaster_job(spark, data_dir):
    """Trains the pooled model, stores it with its feature list, and reports
    the holdout evaluation."""
    path = model_path(spark, data_dir)
    _, summary = T.train(_bars(spark, data_dir), path)
    spark.createDataFrame([("done",)], "state string").write.mode("overwrite").parquet(f"{path}/_complete")
    return (summary)


def stored_model(spark, data_dir):
    """The stored model for a data folder, trained first if none is stored."""
    path = model_path(spark, data_dir)
    if not _exists(spark, f"{path}/_complete"):
        train_forecaster_job(spark, data_dir)
    return T.load_model(path)


def forecast_latest_job(spark, data_dir):
    """Next-bar forecast of every tradable symbol with the stored model."""
    model, names = stored_model(spark, data_dir)
    return (T.forecast(_bars(spark, data_dir), model, names))


def walk_forward_backtest_job(spark, data_dir):
    """The forecaster refitted on the past again and again, judged on the bars that followed."""
    return walk_forward(_bars(spark, data_dir), work_dir(spark, "backtest"))


def score_saved_model_job(spark, data_dir):
    """Predictions of the stored model for every tradable feature row."""
    model, names = stored_model(spark, data_dir)
    f = build_features(_bars(spark, data_dir), include_target=False, only_tradable=True)
    return (T.score(model, names, f).select(*KEYS, "prediction"))


def _scored_holdout(spark, data_dir):
    """The stored model's predictions for its own validation rows."""
    model, names = stored_model(spark, data_dir)
    rows = spark.read.parquet(f"{model_path(spark, data_dir)}/{T.TRAINING_TABLE_DIR}")
    return T.score(model, names, T.holdout_split(rows).filter(F.col("is_validation")))


def per_symbol_holdout_metrics_job(spark, data_dir):
    """The stored model's validation error per symbol."""
    return T.regression_metrics(_scored_holdout(spark, data_dir), S.LABEL_COLUMN, "prediction", by=["symbol"])


def holdout_error_bars_job(spark, data_dir):
    """How far the stored model's validation r2 and rmse could differ by chance."""
    scored = _scored_holdout(spark, data_dir).select("ts", S.LABEL_COLUMN, "prediction")
    return error_bars(materialize(scored))


def align_scoring_features_job(spark, data_dir):
    """Each symbol's latest features in the order of every stored feature list."""
    latest = latest_features(_bars(spark, data_dir))
    return (T.align_feature_sets(latest, read_table(spark, data_dir, "feature_sets")))


# -------------------------------------------------------------------- ingest

def decode_quotes_job(spark, data_dir):
    """Typed bar rows of every decodable landed payload."""
    return P.decode(read_table(spark, data_dir, "quote_payloads"))


def payload_status_job(spark, data_dir):
    """Usable or failed, with reason and fatality, per landed payload."""
    return P.classify(read_table(spark, data_dir, "quote_payloads"), read_table(spark, data_dir, "watchlist"))


# The planning instant of the shipped example collection run.
EXAMPLE_RUN_TIME = datetime(2027, 1, 4, 15, 20, tzinfo=timezone.utc)


def backfill_ranges_job(spark, data_dir, now: datetime = EXAMPLE_RUN_TIME):
    """The bar range the next collection run requests per watched symbol."""
    return G.backfill_ranges(read_table(spark, data_dir, "watchlist"), _bars(spark, data_dir), now)


def new_bars_job(spark, data_dir):
    """Decoded incoming bars later than their symbol's stored mark."""
    decoded = P.decode(read_table(spark, data_dir, "quote_payloads"))
    return G.new_bars(decoded, _bars(spark, data_dir))


def ingest_quotes_job(spark, data_dir, store_path: str | None = None):
    """Run-by-run ingest: appends accepted runs' new bars to a bar store,
    stores each payload's status beside it once and returns the appended bars.  A
    bar is new if it is later than its symbol's bars in both tables, so a
    second run into the same store adds nothing."""
    store = store_path or work_dir(spark, "bar-store")
    bars = _bars(spark, data_dir).select("symbol", "ts")
    known = bars.unionByName(read_if_present(spark, store, "symbol string, ts timestamp"))
    status, appended = G.run_appends(read_table(spark, data_dir, "quote_payloads"),
                                     read_table(spark, data_dir, "watchlist"), known)
    appended = materialize(appended)
    known = read_if_present(spark, f"{store}-status", "fetch_id long")
    status.join(known, "fetch_id", "left_anti").write.mode("append").parquet(f"{store}-status")
    G.append_to_store(appended, store)
    return appended


def run_outcomes_job(spark, data_dir):
    """Per collection run: failures, acceptance and bars appended."""
    status, appended = G.run_appends(read_table(spark, data_dir, "quote_payloads"),
                                     read_table(spark, data_dir, "watchlist"), _bars(spark, data_dir))
    return G.run_outcomes(status, appended)


# ------------------------------------------------------ upkeep and monitoring

def compact_bars_job(spark, data_dir, out_path: str | None = None):
    """Writes a bar store with one bar per symbol and time, the version loaded last."""
    return U.compact_bars(_bars(spark, data_dir), out_path or work_dir(spark, "compacted-bars"))


def recover_missed_bars_job(spark, data_dir, store_path: str | None = None):
    """Ingests the landed payloads into a bar store, then adds and returns the
    delivered bars that this left out: those of rejected runs, and those that
    came after later bars.  A second run into the same store finds nothing."""
    store = store_path or work_dir(spark, "bar-store")
    ingest_quotes_job(spark, data_dir, store)
    stored = _bars(spark, data_dir).select("symbol", "ts").unionByName(
        read_if_present(spark, store, "symbol string, ts timestamp"))
    missed = materialize(U.missed_bars(read_table(spark, data_dir, "quote_payloads"),
                                       read_table(spark, data_dir, "watchlist"), stored))
    G.append_to_store(missed, store)
    return missed


def stale_symbol_report_job(spark, data_dir, now: datetime = EXAMPLE_RUN_TIME):
    """Watched symbols whose bars are older than their planned sessions allow."""
    return U.stale_symbols(read_table(spark, data_dir, "watchlist"), read_table(spark, data_dir, "sessions"),
                           _bars(spark, data_dir), now)


def find_history_gaps_job(spark, data_dir):
    """Time ranges inside the stored histories where trading was planned but no bar is stored."""
    return U.history_gaps(read_table(spark, data_dir, "sessions"), _bars(spark, data_dir))


def forecast_accuracy_by_hour_job(spark, data_dir):
    """How far stored forecasts missed the next bar's return, per symbol and hour of day."""
    return M.forecast_accuracy(read_table(spark, data_dir, "forecasts"), _bars(spark, data_dir))


def audit_forecast_inputs_job(spark, data_dir):
    """Whether each stored forecast started from the newest bar known to it, at that bar's close."""
    return M.forecast_inputs(read_table(spark, data_dir, "forecasts"), _bars(spark, data_dir))


def feature_drift_report_job(spark, data_dir):
    """How far each model feature has shifted on the latest day of bars."""
    return M.feature_drift(_bars(spark, data_dir))


# ----------------------------------------------------------------- histories

def history_file_status_job(spark, data_dir):
    """Every history file, its symbol and whether combining reads it."""
    return HS.file_status(read_table(spark, data_dir, "history_lines")).drop("header")


def parse_history_times_job(spark, data_dir):
    """UTC instants of the local time text of every history data line."""
    d = HS.read_lines(read_table(spark, data_dir, "history_lines"))
    return d.select("file_name", "line_no", "datetime_text", "ts")


def combine_histories_job(spark, data_dir, out_path: str | None = None):
    """Combines every history file into one bar table and returns it."""
    out = out_path or work_dir(spark, "combined-bars")
    return H.combine_histories(read_table(spark, data_dir, "history_lines"), out)


def write_symbol_histories_job(spark, data_dir, out_path: str | None = None):
    """Writes one CSV history per symbol and returns the written lines."""
    rows = materialize(H.history_rows(_bars(spark, data_dir)))
    H.write_symbol_histories(rows, out_path or work_dir(spark, "histories"))
    return rows.drop("ts")


# --------------------------------------------------------------------- cycle

def hourly_cycle_job(spark, data_dir):
    """One ingest -> history -> train -> forecast cycle over the given tables."""
    from tidemark.plans.cycle import hourly_cycle

    return (hourly_cycle(spark, _bars(spark, data_dir), read_table(spark, data_dir, "quote_payloads"),
                                read_table(spark, data_dir, "watchlist"), work_dir(spark, "cycle")))
