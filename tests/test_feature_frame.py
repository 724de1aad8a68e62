"""The feature frame agrees with every single-indicator job (each of which is
checked against reference SQL), has the 59 features in model order, and
its null profile shows the warm-up rows."""

import pytest

from tidemark import settings as S
from tidemark.operators.layout import SeriesLayout, with_chunks
from tidemark.plans import catalog
from tidemark.plans.features import build_features, latest_feature_rows, latest_features

from tests.compare import diff

JOBS = ["close_lags", "bar_returns", "rolling_close_stats", "close_ema", "rsi", "macd", "bollinger_bands",
        "average_true_range", "channel_distance", "close_zscore", "price_momentum", "next_bar_return",
        "calendar_cycles", "context_features"]


@pytest.fixture(scope="module")
def frame(spark, mid_dir):
    f = build_features(spark.read.parquet(f"{mid_dir}/bars.parquet"))
    return f.toPandas().round(6)


def test_feature_order(frame):
    assert list(frame.columns) == ["symbol", "seq", "ts", *S.FEATURE_COLUMNS, S.LABEL_COLUMN]


@pytest.mark.parametrize("job", JOBS)
def test_agrees_with_indicator_job(spark, mid_dir, frame, job):
    single = getattr(catalog, f"{job}_job")(spark, mid_dir).toPandas()
    cols = [c for c in single.columns if c != "true_range"]
    problems = diff(frame[cols], single[cols])
    assert not problems, problems


def test_null_profile(spark, mid_dir):
    prof = {r["feature"]: r for r in catalog.feature_null_profile_job(spark, mid_dir).collect()}
    assert [prof[c]["position"] for c in S.FEATURE_COLUMNS] == list(range(1, 60))
    clean = catalog.clean_bars_job(spark, mid_dir)
    sizes = [r["count"] for r in clean.groupBy("symbol").count().collect()]
    assert prof["close_lag_50"]["nulls"] == sum(min(n, 50) for n in sizes)
    assert prof["open"]["nulls"] == 0


def test_equal_closes_deviate_by_exactly_nothing():
    import numpy as np
    from tidemark.operators.rolling import rolling_columns

    close = np.full(40, 10.1)
    got = rolling_columns(close, close, close, np.arange(1, 41))
    assert (got["rolling_std_20"][19:] == 0).all() and np.isnan(got["zscore_20"]).all()


def test_latest_features_are_the_last_rows_of_the_frame(spark, small_dir):
    bars = spark.read.parquet(f"{small_dir}/bars.parquet")
    layout = SeriesLayout(cell_rows=100, chunk_rows=256)  # several chunks for the longest series
    want = latest_feature_rows(build_features(bars, include_target=False, only_tradable=True)).toPandas()
    problems = diff(latest_features(bars, layout).toPandas(), want)
    assert not problems, problems


def test_a_task_holds_a_bounded_part_of_a_long_series(spark):
    rows = spark.range(1, 120_001).selectExpr("'AAA' AS symbol", "id AS seq", "120000L AS series_rows")
    parts = with_chunks(rows, "seq", 199).groupBy("_chunk").count().collect()
    assert len(parts) == 3 and max(r["count"] for r in parts) <= 50_200
