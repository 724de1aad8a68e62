"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a frame as a table in the shared checkpoint folder and returns it
    read back: computed once, and safe from lost executors."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Maps Arrow batches to columns given as a dict in the order of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = rows(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type, from_pandas=False) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A batch's texts; a null text is empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given helper names, with underscores added to those that ``df`` has as columns."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def key_ranges(df: DataFrame, key: str, size: Column, target: int) -> tuple[list[int], int]:
    """Cut points of an integer key that split ``df`` into ranges of about
    ``target`` summed ``size`` each, and the number of ranges.  Only the cut
    points, one per range, reach the driver."""
    total = df.agg(F.sum(size)).first()[0] or 0
    parts = max(1, -(-int(total) // target))
    if parts == 1:
        return [], 1
    steps = [i / parts for i in range(1, parts)]
    cuts = df.agg(F.percentile_approx(key, F.array(*map(F.lit, steps)), max(10_000, 20 * parts))).first()[0]
    cuts = sorted(set(cuts or []))
    return cuts, len(cuts) + 1


def range_of(key: Column, cuts: list[int]) -> Column:
    """The number of ascending ``cuts`` at or below a key; 0 for a null key.
    Looks among the first cuts of blocks, then within one block."""
    if not cuts:
        return F.lit(0)
    step = max(1, int(len(cuts) ** 0.5))
    blocks = [cuts[i:i + step] for i in range(0, len(cuts), step)]
    below = lambda array: F.size(F.filter(array, lambda c: c <= key))
    block = below(F.lit([b[0] for b in blocks]).cast("array<long>"))
    inside = below(F.element_at(F.array(*[F.lit(b).cast("array<long>") for b in blocks]), block))
    return F.when(key.isNull() | (key < cuts[0]), F.lit(0)).otherwise((block - 1) * step + inside)
