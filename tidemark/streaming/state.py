"""Keyed state of the streams: one small value per symbol, held by Spark's
state store and saved with the stream's progress."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark import settings as S
from tidemark.operators.series_tail import COLUMNS, INDICATORS, SeriesTail
from tidemark.operators.recurrences import STATES

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their keyed state in the store that supports
    it; the session's own setting is put back."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)


class NewerThanMark(StatefulProcessor):
    """Passes on bars later than their symbol's mark, the latest bar time so
    far, payload by payload in landing order; rows of failed payloads pass too.
    The marks of stored bars are the initial state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._mark = handle.getValueState("mark", "at long")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self._mark.update((int(initialState["at"].max()),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        found = pd.concat(list(rows)).drop_duplicates(["fetch_id", "position"])
        failed = found[~found["ok"]]
        bars = found[found["ok"]].sort_values(["landed", "fetch_id"], kind="stable")
        mark = self._mark.get()[0] if self._mark.exists() else np.iinfo(np.int64).min
        if len(bars):
            newest = bars.groupby(["landed", "fetch_id"], sort=True)["at"].max()
            before = np.maximum.accumulate([mark, *newest])
            self._mark.update((int(before[-1]),))
            marks = pd.Series(before[:-1], index=newest.index, name="mark")
            bars = bars[bars["at"].to_numpy() > marks.loc[list(zip(bars["landed"], bars["fetch_id"]))].to_numpy()]
        yield pd.concat([failed, bars])

    def close(self) -> None:
        pass


class LatestIndicators(StatefulProcessor):
    """Keeps the recent bars of each tradable symbol and gives its latest bar
    with all indicators whenever bars arrive; bars of context symbols pass."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._tail = handle.getValueState("tail", "first long, start array<double>, bars binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if key[0] in S.CONTEXT_SYMBOLS:
            for part in rows:
                yield part.assign(seq=0, **{c: np.nan for c in INDICATORS})[["symbol", "seq", *COLUMNS, *INDICATORS]]
            return
        tail = SeriesTail()
        if self._tail.exists():
            first, start, bars = self._tail.get()
            tail = SeriesTail(np.frombuffer(bars).reshape(-1, len(COLUMNS)), first, dict(zip(STATES, start)) if len(start) else None)
        for part in rows:
            tail.add(part[list(COLUMNS)].to_numpy(float))
        start = [tail.start[name] for name in STATES] if tail.start else []
        self._tail.update((tail.first, start, tail.bars.tobytes()))
        yield pd.DataFrame([{"symbol": key[0], **tail.latest()}])[["symbol", "seq", *COLUMNS, *INDICATORS]]

    def close(self) -> None:
        pass
