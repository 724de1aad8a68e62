"""Exponentially weighted recurrences over whole series: EMA, RSI averages,
MACD signal and ATR.

``ewm(x, a, m)`` is ``y = (1 - a) * y_prev + a * x``, started at the first
non-null ``x`` and hidden until ``m`` non-null inputs were seen.  Each value
depends on the whole history, which no built-in window function expresses,
so the series is processed chunk by chunk (see ``layout``):

1. every chunk but a key's last is run from a zero start state (the first
   chunk from its seeds) and reports its end state: a small table;
2. the end states are folded along each key, in chunk order, into the exact
   start state of every chunk (all recurrences are affine in their start);
3. every chunk is run again from its start state, emitting the values.

Only one chunk's rows are ever in one task.  Step 1 and 2 are empty when every
key fits in one chunk.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidemark import settings as S
from tidemark.operators.layout import CHUNK, HALO, SERIES_ROWS, SeriesLayout, DEFAULT_LAYOUT, with_chunks
from tidemark.operators.rolling import ROLLING_OUTPUTS, rolling_columns

SIGNAL_ALPHA = 2.0 / (S.MACD_SIGNAL + 1)


def _state_alphas() -> dict[str, float]:
    alphas = {f"ema_{n}": 2.0 / (n + 1) for n in sorted(set(S.EMA_SPANS) | {S.MACD_FAST, S.MACD_SLOW})}
    alphas["signal"] = SIGNAL_ALPHA
    for n in S.RSI_PERIODS:
        alphas[f"gain_{n}"] = 1.0 / n
        alphas[f"loss_{n}"] = 1.0 / n
    alphas[f"atr_{S.ATR_PERIOD}"] = 1.0 / S.ATR_PERIOD
    return alphas


STATE_ALPHAS = _state_alphas()
STATES = tuple(STATE_ALPHAS)
START = "_start"

# Output columns and the first position at which each is shown.
OUTPUT_FIRST_SEQ = {
    **{f"ema_{n}": n for n in S.EMA_SPANS},
    **{f"rsi_{n}": n + 1 for n in S.RSI_PERIODS},
    "macd": S.MACD_SLOW,
    "macd_signal": S.MACD_SLOW + S.MACD_SIGNAL - 1,
    "macd_histogram": S.MACD_SLOW + S.MACD_SIGNAL - 1,
    f"atr_{S.ATR_PERIOD}": S.ATR_PERIOD,
}
OUTPUTS = tuple(OUTPUT_FIRST_SEQ)


def _ewm(x: np.ndarray, alpha: float, start: float | None) -> np.ndarray:
    """Runs the recurrence; with ``start`` it continues from that state."""
    if start is None:
        return pd.Series(x, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()
    s = pd.Series(np.concatenate(([start], x)), dtype="float64")
    return s.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


def run_states(close: np.ndarray, delta: np.ndarray, true_range: np.ndarray, seq: np.ndarray,
               start: dict[str, float] | None) -> dict[str, np.ndarray]:
    """All state series of one chunk.  ``start`` None means the series begins
    here (seeded from the first inputs); otherwise it is continued."""
    def st(name):
        return None if start is None else start[name]

    out = {}
    for n in sorted(set(S.EMA_SPANS) | {S.MACD_FAST, S.MACD_SLOW}):
        out[f"ema_{n}"] = _ewm(close, STATE_ALPHAS[f"ema_{n}"], st(f"ema_{n}"))
    macd = out[f"ema_{S.MACD_FAST}"] - out[f"ema_{S.MACD_SLOW}"]
    if start is None:
        macd = np.where(seq >= S.MACD_SLOW, macd, np.nan)
    out["macd"] = macd
    out["signal"] = _ewm(macd, SIGNAL_ALPHA, st("signal"))
    gains = np.where(np.isnan(delta), np.nan, np.maximum(delta, 0.0))
    losses = np.where(np.isnan(delta), np.nan, np.maximum(-delta, 0.0))
    for n in S.RSI_PERIODS:
        out[f"gain_{n}"] = _ewm(gains, 1.0 / n, st(f"gain_{n}"))
        out[f"loss_{n}"] = _ewm(losses, 1.0 / n, st(f"loss_{n}"))
    out[f"atr_{S.ATR_PERIOD}"] = _ewm(true_range, 1.0 / S.ATR_PERIOD, st(f"atr_{S.ATR_PERIOD}"))
    return out


def outputs_from_states(states: dict[str, np.ndarray], seq: np.ndarray) -> dict[str, np.ndarray]:
    """Visible indicator values, hidden before each one's first position."""
    res = {}
    for n in S.EMA_SPANS:
        res[f"ema_{n}"] = states[f"ema_{n}"]
    for n in S.RSI_PERIODS:
        g, l = states[f"gain_{n}"], states[f"loss_{n}"]
        total = g + l
        with np.errstate(divide="ignore", invalid="ignore"):
            res[f"rsi_{n}"] = np.where(total != 0, 100.0 * g / total, np.nan)
    res["macd"] = states["macd"]
    res["macd_signal"] = states["signal"]
    res["macd_histogram"] = states["macd"] - states["signal"]
    res[f"atr_{S.ATR_PERIOD}"] = states[f"atr_{S.ATR_PERIOD}"]
    for name, first in OUTPUT_FIRST_SEQ.items():
        res[name] = np.where(seq >= first, res[name], np.nan)
    return res


def price_changes(close: np.ndarray, high: np.ndarray, low: np.ndarray, prev_close: np.ndarray):
    """Close changes and true ranges, given the closes before."""
    delta = close - prev_close
    tr = np.fmax(high - low, np.fmax(np.abs(high - prev_close), np.abs(low - prev_close)))
    return delta, tr


def signal_response(r: float, m: int) -> float:
    """End value of the signal after ``m`` rows when an EMA feeding the MACD
    starts at 1 and all inputs are 0: 0.2 * sum_j 0.8^(m-j) r^j."""
    q = 1.0 - SIGNAL_ALPHA
    return SIGNAL_ALPHA * r * (r ** m - q ** m) / (r - q)


def _summary_schema(keys: Sequence[str], key_types) -> StructType:
    fields = [StructField(k, t, True) for k, t in zip(keys, key_types)]
    fields += [StructField(CHUNK, LongType(), False), StructField("_rows", LongType(), False)]
    fields += [StructField(f"_s_{s}", DoubleType(), True) for s in STATES]
    return StructType(fields)


def _start_schema(keys: Sequence[str], key_types) -> StructType:
    fields = [StructField(k, t, True) for k, t in zip(keys, key_types)]
    fields += [StructField(CHUNK, LongType(), False)]
    fields += [StructField(f"_start_{s}", DoubleType(), True) for s in STATES]
    return StructType(fields)


def _chunk_summaries(chunked: DataFrame, keys: Sequence[str], seq: str, key_types) -> DataFrame:
    schema = _summary_schema(keys, key_types)
    names = [f.name for f in schema.fields]

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(seq)
        close = pdf["close"].to_numpy(dtype="float64")
        prev = np.concatenate(([np.nan], close[:-1]))
        delta, tr = price_changes(close, pdf["high"].to_numpy(dtype="float64"), pdf["low"].to_numpy(dtype="float64"), prev)
        own = ~pdf[HALO].to_numpy()
        s = pdf[seq].to_numpy()[own]
        chunk = int(pdf[CHUNK].iloc[0])
        start = None if chunk == 0 else {name: 0.0 for name in STATES}
        states = run_states(close[own], delta[own], tr[own], s, start)
        row = {k: pdf[k].iloc[0] for k in keys}
        row[CHUNK] = chunk
        row["_rows"] = int(own.sum())
        for name in STATES:
            row[f"_s_{name}"] = float(states[name][-1]) if len(s) else np.nan
        return pd.DataFrame([row], columns=names)

    return chunked.groupBy(*keys, CHUNK).applyInPandas(summarize, schema)


def _fold_starts(summaries: DataFrame, keys: Sequence[str], key_types) -> DataFrame:
    schema = _start_schema(keys, key_types)
    names = [f.name for f in schema.fields]
    fast = 1.0 - STATE_ALPHAS[f"ema_{S.MACD_FAST}"]
    slow = 1.0 - STATE_ALPHAS[f"ema_{S.MACD_SLOW}"]

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK)
        rows = []
        state = None
        for rec in pdf.to_dict("records"):
            chunk, m = int(rec[CHUNK]), int(rec["_rows"])
            zero_end = {name: rec[f"_s_{name}"] for name in STATES}
            if state is None:
                state = zero_end
            else:
                nxt = {name: (1.0 - STATE_ALPHAS[name]) ** m * state[name] + zero_end[name] for name in STATES}
                nxt["signal"] = ((1.0 - SIGNAL_ALPHA) ** m * state["signal"]
                                 + signal_response(fast, m) * state[f"ema_{S.MACD_FAST}"]
                                 - signal_response(slow, m) * state[f"ema_{S.MACD_SLOW}"]
                                 + zero_end["signal"])
                state = nxt
            out = {k: rec[k] for k in keys}
            out[CHUNK] = chunk + 1
            out.update({f"_start_{name}": state[name] for name in STATES})
            rows.append(out)
        return pd.DataFrame(rows, columns=names)

    return summaries.groupBy(*keys).applyInPandas(fold, schema)


def chunk_start_states(df: DataFrame, keys: Sequence[str], seq: str,
                       layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Start state of every chunk after a key's first (steps 1 and 2).  Needs
    ``close``, ``high``, ``low``, ``seq`` and ``series_rows``."""
    key_types = [df.schema[k].dataType for k in keys]
    base = df.select(*keys, seq, "close", "high", "low", SERIES_ROWS)
    chunked = with_chunks(base, seq, 1, layout)
    last_chunk = F.floor((F.col(SERIES_ROWS) - 1) / layout.chunk_rows)
    chunked = chunked.filter(F.col(CHUNK) < last_chunk).drop(SERIES_ROWS)
    return _fold_starts(_chunk_summaries(chunked, keys, seq, key_types), keys, key_types)


def add_recurrences(windowed: DataFrame, starts: DataFrame | None, keys: Sequence[str], seq: str,
                    rolling: bool = False, layout: SeriesLayout = DEFAULT_LAYOUT, outputs: Sequence[str] = OUTPUTS) -> DataFrame:
    """Step 3: adds the recurrence outputs to rows that carry ``_chunk``,
    ``close``, ``close_delta`` (close minus previous close, null at the first
    row) and ``true_range``; ``starts`` (None when every series fits in one
    chunk) gives the carried start states.  Rows of one chunk are processed
    together, so a chunk's start states come with its first row only, and
    ``outputs`` names the recurrences to return.  With ``rolling`` the rows also carry the chunk's look-back halo
    (``_halo``), the rolling-frame statistics are added too, and halo rows
    are dropped."""
    d = windowed
    if starts is not None:
        carried = starts.select(*keys, CHUNK, F.array(*[f"_start_{s}" for s in STATES]).alias(START))
        first_row = (F.col(seq) - 1) % layout.chunk_rows == 0
        d = d.join(carried, on=list(keys) + [CHUNK], how="left").withColumn(START, F.when(first_row, F.col(START)))
    new_cols = list(outputs) + (list(ROLLING_OUTPUTS) if rolling else [])
    in_fields = [f for f in d.schema.fields if f.name not in (START, HALO)]
    out_schema = StructType(in_fields + [StructField(n, DoubleType(), True) for n in new_cols])
    out_names = [f.name for f in out_schema.fields]
    has_halo = HALO in d.columns

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(seq)
        roll = {}
        if rolling:
            roll = rolling_columns(pdf["close"].to_numpy(dtype="float64"), pdf["high"].to_numpy(dtype="float64"),
                                   pdf["low"].to_numpy(dtype="float64"), pdf[seq].to_numpy())
        if has_halo:
            own = ~pdf[HALO].to_numpy(dtype=bool)
            roll = {k: v[own] for k, v in roll.items()}
            pdf = pdf[own]
        if pdf.empty:
            return pd.DataFrame(columns=out_names)
        s = pdf[seq].to_numpy()
        first = pdf.iloc[0]
        if int(first[CHUNK]) == 0:
            start = None
        else:
            start = dict(zip(STATES, map(float, first[START])))
        states = run_states(pdf["close"].to_numpy(dtype="float64"), pdf["close_delta"].to_numpy(dtype="float64"),
                            pdf["true_range"].to_numpy(dtype="float64"), s, start)
        res = outputs_from_states(states, s)
        res.update(roll)
        return pdf.assign(**{name: res[name] for name in new_cols})[out_names]

    out = d.groupBy(*keys, CHUNK).applyInPandas(run, out_schema)
    return out.select(*[F.when(~F.isnan(F.col(n)), F.col(n)).alias(n) if n in new_cols else F.col(f"`{n}`")
                        for n in out_names])
