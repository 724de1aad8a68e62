"""Hand-worked indicator cases: closes 10, 11, 13, 12, 15 with high = close + 1
and low = close - 1, short periods, and the edge cases of flat, rising,
falling and zero closes."""

import numpy as np
import pytest

from tidemark.operators import indicators as I
from tidemark.operators.clean import number_bars
from tidemark.operators.layout import SeriesLayout, bounded_windows
from tidemark.operators.recurrences import _ewm
from tidemark.operators.rolling import _frames
from tidemark.plans.catalog import recurrence_frame
from tidemark.plans.features import build_features

from tests.helpers import bars_df, by_seq, hourly

CLOSES = [10, 11, 13, 12, 15]


def approx(values, expected):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, abs=1e-6)


@pytest.fixture(scope="module")
def short_frame(spark):
    numbered = number_bars(bars_df(spark, hourly("AAA", CLOSES)))

    def cols(w):
        return (I.return_columns(w, (1,)) + I.rolling_columns(w, (3,))
                + [I.true_range_column(w), I.label_column(w)])

    return bounded_windows(numbered, ["symbol"], "seq", 2, cols, lookahead=1)


def test_returns_and_label(short_frame):
    rows = by_seq(short_frame, ["return_1", "target_return"])
    approx([r[0] for r in rows], [None, 0.1, 0.181818, -0.076923, 0.25])
    approx([r[1] for r in rows], [0.1, 0.181818, -0.076923, 0.25, None])


def test_rolling_mean_and_sample_std(short_frame):
    rows = by_seq(short_frame, ["rolling_mean_3", "rolling_std_3"])
    approx([r[0] for r in rows], [None, None, 11.333333, 12, 13.333333])
    approx([r[1] for r in rows], [None, None, 1.527525, 1, 1.527525])


def test_true_range(short_frame):
    approx([r[0] for r in by_seq(short_frame, ["true_range"])], [2, 2, 3, 2, 4])


def test_ewm_kernels():
    close = np.array(CLOSES, dtype=float)
    ema = _ewm(close, 2 / 4, None)
    approx(list(np.where(np.arange(1, 6) >= 3, ema, np.nan)[2:]), [11.75, 11.875, 13.4375])
    d = np.concatenate(([np.nan], np.diff(close)))
    g = _ewm(np.where(np.isnan(d), np.nan, np.maximum(d, 0)), 0.5, None)
    l = _ewm(np.where(np.isnan(d), np.nan, np.maximum(-d, 0)), 0.5, None)
    approx(list((100 * g / (g + l))[2:]), [100, 60, 88.235294])
    atr = _ewm(np.array([2, 2, 3, 2, 4.0]), 0.5, None)
    approx(list(atr[1:]), [2, 2.5, 2.25, 3.125])


def test_continuing_a_recurrence_equals_running_it_whole():
    x = np.random.default_rng(3).normal(100, 5, 500)
    whole = _ewm(x, 0.1, None)
    tail = _ewm(x[300:], 0.1, whole[299])
    assert np.allclose(whole[300:], tail, rtol=1e-12)


@pytest.fixture(scope="module")
def cases(spark):
    rows = (hourly("FLAT", [50] * 40) + hourly("UP", range(1, 41)) + hourly("DOWN", range(40, 0, -1))
            + hourly("ZERO", [10, 0, 5]))
    return build_features(bars_df(spark, rows)).cache()


def test_flat_closes(cases):
    rows = cases.filter("symbol = 'FLAT' AND seq = 40").first()
    assert rows["rolling_std_20"] == 0 and rows["bollinger_bandwidth"] == 0
    assert rows["zscore_20"] is None and rows["rsi_14"] is None


def test_rising_and_falling_rsi(cases):
    assert cases.filter("symbol = 'UP' AND seq = 40").first()["rsi_14"] == pytest.approx(100)
    assert cases.filter("symbol = 'DOWN' AND seq = 40").first()["rsi_14"] == pytest.approx(0)


def test_macd_first_positions(cases):
    rows = by_seq(cases.filter("symbol = 'UP'"), ["seq", "macd", "macd_signal", "ema_26"])
    assert [r[0] for r in rows if r[1] is not None][0] == 26
    assert [r[0] for r in rows if r[2] is not None][0] == 34
    assert [r[0] for r in rows if r[3] is not None][0] == 26


def test_zero_close_breaks_returns_and_label(cases):
    rows = by_seq(cases.filter("symbol = 'ZERO'"), ["return_1", "target_return"])
    assert [r[0] for r in rows] == [None, pytest.approx(-1.0), None]
    assert [r[1] is not None for r in rows] == [True, False, False]


def test_no_context_symbols_give_zero_context(cases):
    row = cases.first()
    assert [row[c] for c in ("market_return_1", "market_return_5", "vix_return_1", "vix_return_5",
                             "vix_close")] == [0.0] * 5


def test_dirty_rows_are_skipped_by_lags(spark):
    from datetime import timedelta

    rows = hourly("AAA", [10, 11, 12, 13])
    t = rows[1][1] + timedelta(minutes=30)
    rows += [("AAA", None, 1.0, 2.0, 0.5, 1.0, 1.0, t),          # unreadable time
             ("AAA", t, float("nan"), 2.0, 0.5, 1.0, 1.0, t),      # price that was 'abc'
             ("AAA", t, 1.0, float("inf"), 0.5, 1.0, 1.0, t),      # infinite price
             ("AAA", t, 1.0, 2.0, 0.5, 1.0, None, t)]              # missing volume
    f = build_features(bars_df(spark, rows))
    got = by_seq(f, ["seq", "close", "close_lag_1"])
    assert got == [(1, 10.0, None), (2, 11.0, 10.0), (3, 12.0, 11.0), (4, 13.0, 12.0)]


def test_chunked_layout_equals_single_chunk(spark):
    rng = np.random.default_rng(7)
    closes = list(np.round(100 + np.cumsum(rng.normal(0, 1, 900)), 2))
    rows = hourly("HOT", closes) + hourly("COLD", closes[:50])
    df = bars_df(spark, rows)
    a = build_features(df).orderBy("symbol", "seq").toPandas()
    b = build_features(df, layout=SeriesLayout(cell_rows=37, chunk_rows=256)).orderBy("symbol", "seq").toPandas()
    assert list(a["seq"]) == list(b["seq"])
    for c in a.columns[3:]:
        x, y = a[c].to_numpy(dtype=float), b[c].to_numpy(dtype=float)
        same = (np.isnan(x) & np.isnan(y)) | np.isclose(x, y, rtol=1e-9, atol=1e-9)
        assert same.all(), c


def test_input_order_and_partitioning_change_nothing(spark):
    rng = np.random.default_rng(11)
    rows = hourly("AAA", list(rng.uniform(10, 20, 120))) + hourly("BBB", list(rng.uniform(10, 20, 80)))
    rows = rows + rows[:5]
    df = bars_df(spark, rows)
    shuffled = bars_df(spark, list(reversed(rows))).repartition(5)
    a = build_features(df).orderBy("symbol", "seq").toPandas()
    b = build_features(shuffled).orderBy("symbol", "seq").toPandas()
    assert a.fillna(-1).round(9).equals(b.fillna(-1).round(9))


def test_rolling_statistics_equal_single_frames():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 50):
        for size in (n - 1, n, n + 1, 2 * n, 5 * n + 3):
            x = 1e6 + np.cumsum(rng.normal(size=size))
            x[size // 2:] = x[size // 2] if size else 0.0  # ends flat
            got = _frames(x, n, ("mean", "std", "max", "min") if n > 1 else ("mean", "max", "min"))
            for i in range(size):
                frame = x[max(0, i - n + 1):i + 1]
                want = {"mean": frame.mean(), "max": frame.max(), "min": frame.min()}
                if n > 1 and len(frame) == n:
                    want["std"] = 0.0 if (frame == frame[0]).all() else (frame - frame[0]).std(ddof=1)
                for k, v in want.items():
                    assert got[k][i] == pytest.approx(v, rel=1e-9) if len(frame) == n else np.isnan(got[k][i])


def test_carried_recurrences_equal_those_of_one_chunk(spark):
    # Made-up prices; the second run cuts the series into three chunks.
    bars = bars_df(spark, hourly("AAA", [100 + 10 * np.sin(i / 7) + i % 5 for i in range(700)]))
    names = ["macd_signal", "rsi_14"]
    whole, cut = recurrence_frame(bars, names), recurrence_frame(bars, names, SeriesLayout(chunk_rows=256))
    assert cut.columns == ["symbol", "seq", "ts", "series_rows", "true_range", *names]
    for a, b in zip(by_seq(whole, names), by_seq(cut, names), strict=True):
        approx(a, b)
