"""Skew-safe layout of ordered series.

A series is all rows of one key (usually a symbol), in a total order.  One
key may hold a large share of all rows, so no step here gives one key's rows
to one task:

* ``number_series`` gives each row its 1-based position.  Rows are cut into
  *cells*: ranges of a numeric position column (time, or an earlier
  position) whose width is chosen per key from the key's row count and span,
  so a cell holds about ``cell_rows`` rows whatever the key's size.  Rows are
  numbered inside their cell by a window, and the cells' row counts (a small
  table) give each cell its starting offset.
* ``with_chunks`` cuts numbered series into chunks of ``chunk_rows`` rows and
  copies the last ``halo`` rows of each chunk into the next one, so any
  window looking back at most ``halo`` rows is exact inside a chunk.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.session import join_small, materialize


@dataclass(frozen=True)
class SeriesLayout:
    """Sizes that bound the rows one task handles.

    ``cell_rows``: target rows per numbering cell.  ``chunk_rows``: rows per
    window chunk; it must cover the longest look-back and the recurrence
    seeds (at least 256 rows)."""

    cell_rows: int = 2_000_000
    chunk_rows: int = 50_000

    def __post_init__(self):
        if self.chunk_rows < 256:
            raise ValueError("chunk_rows must be at least 256")
        if self.cell_rows < 1:
            raise ValueError("cell_rows must be positive")


DEFAULT_LAYOUT = SeriesLayout()

SERIES_ROWS = "series_rows"
CHUNK = "_chunk"
HALO = "_halo"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def number_series(df: DataFrame, keys: Sequence[str], order: Sequence, position: Column,
                  out: str = "seq", layout: SeriesLayout = DEFAULT_LAYOUT, with_stats: bool = False):
    """Adds ``out``, the 1-based position of each row in its key's order, and
    ``series_rows``, the key's row count.

    ``order`` is the full sort order (column names or sort expressions) and
    ``position`` a non-null numeric column that never decreases along it
    (for example the microseconds of the first order column).  With
    ``with_stats`` it returns (frame, stats), stats being the small written
    table of one row per key with its ``series_rows``."""
    keys = list(keys)
    d = df.withColumn("_position_key", position)
    stats = (
        d.groupBy(*_cols(keys))
        .agg(F.count(F.lit(1)).alias(SERIES_ROWS), F.min("_position_key").alias("_lo"), F.max("_position_key").alias("_hi"))
        .withColumn(
            "_width",
            F.when(
                F.col(SERIES_ROWS) > layout.cell_rows,
                F.greatest(
                    F.lit(1).cast("long"),
                    F.ceil((F.col("_hi") - F.col("_lo") + 1).cast("double") * layout.cell_rows / F.col(SERIES_ROWS)),
                ),
            ),
        )
        .drop("_hi")
    )
    stats = materialize(stats)
    d = join_small(d, stats, on=keys)
    d = d.withColumn(
        "_cell",
        F.when(F.col("_width").isNull(), F.lit(0).cast("long")).otherwise(
            F.floor((F.col("_position_key") - F.col("_lo")) / F.col("_width"))
        ),
    )
    order_cols = [F.col(f"`{c}`") if isinstance(c, str) else c for c in order]
    in_cell = Window.partitionBy(*_cols(keys), F.col("_cell")).orderBy(*order_cols)
    numbered = d.withColumn("_local", F.row_number().over(in_cell))
    cells = d.groupBy(*_cols(keys), F.col("_cell")).agg(F.count(F.lit(1)).alias("_cell_rows"))
    before = Window.partitionBy(*_cols(keys)).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("_offset", F.coalesce(F.sum("_cell_rows").over(before), F.lit(0))).drop("_cell_rows")
    # The numbered side is already hash partitioned by (keys, cell); the offsets
    # are one row per cell, so this join moves only the small side.
    out_df = numbered.join(offsets, on=keys + ["_cell"], how="inner")
    out_df = out_df.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
    out_df = out_df.drop("_position_key", "_lo", "_width", "_cell", "_local", "_offset")
    if with_stats:
        return out_df, stats.select(*_cols(keys), F.col(SERIES_ROWS))
    return out_df


def long_series(stats: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Keys whose series span more than one chunk (from ``number_series``
    stats): the only ones whose recurrences need carried start states."""
    return stats.filter(F.col(SERIES_ROWS) > layout.chunk_rows)


def with_chunks(df: DataFrame, seq: str, halo: int, layout: SeriesLayout = DEFAULT_LAYOUT,
                lookahead: int = 0) -> DataFrame:
    """Adds ``_chunk`` and ``_halo``.  Each row goes to its own chunk; a copy
    flagged as halo goes to the next chunk when the row is among the last
    ``halo`` rows of a chunk that is not the key's last, and to the previous
    chunk when it is among the first ``lookahead`` rows of a chunk after the
    first.  Needs ``series_rows``."""
    if halo + lookahead > layout.chunk_rows:
        raise ValueError("halo longer than a chunk")
    size = layout.chunk_rows
    chunk = F.floor((F.col(seq) - 1) / size)
    offset = (F.col(seq) - 1) % size
    last_chunk = F.floor((F.col(SERIES_ROWS) - 1) / size)
    forward = (offset >= size - halo) & (chunk < last_chunk)
    backward = (offset < lookahead) & (chunk > 0)
    shifts = F.array_compact(F.array(
        F.lit(0),
        F.when(forward, F.lit(1)),
        F.when(backward, F.lit(-1)),
    ))
    return (
        df.withColumn("_shift", F.explode(shifts))
        .withColumn(HALO, F.col("_shift") != 0)
        .withColumn(CHUNK, (chunk + F.col("_shift")).cast("long"))
        .drop("_shift")
    )


def chunk_window(keys: Sequence[str], seq: str) -> WindowSpec:
    """Window over one chunk of a key's series, in series order."""
    return Window.partitionBy(*_cols(keys), F.col(CHUNK)).orderBy(F.col(seq))


def bounded_windows(df: DataFrame, keys: Sequence[str], seq: str, lookback: int,
                    columns: Callable[[WindowSpec], list[Column]],
                    layout: SeriesLayout = DEFAULT_LAYOUT, keep_chunk: bool = False,
                    lookahead: int = 0) -> DataFrame:
    """Evaluates window columns that look back at most ``lookback`` rows (and
    ahead at most ``lookahead``), chunk by chunk.  ``columns(w)`` builds
    aliased columns over the window ``w``."""
    d = with_chunks(df, seq, lookback, layout, lookahead)
    w = chunk_window(keys, seq)
    d = d.select("*", *columns(w)).filter(~F.col(HALO)).drop(HALO)
    return d if keep_chunk else d.drop(CHUNK)
