"""Each symbol's latest stored bar time, timed row count and last load time,
maintained as bars are appended to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def bar_marks(bars: DataFrame) -> DataFrame:
    """Per symbol with a timed row: last_ts, rows and last_loaded.  On a
    stream this is a stateful aggregation with one small state per symbol,
    partially aggregated before the shuffle."""
    return (bars.filter(F.col("ts").isNotNull()).groupBy("symbol")
            .agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).cast("long").alias("rows"),
                 F.max("loaded_at").alias("last_loaded")))


def start_bar_marks(bars_stream: DataFrame, table_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Runs ``bar_marks`` over a stream of stored bars; after each micro-batch
    the full marks table at ``table_path`` is replaced.  State and progress
    live in ``checkpoint``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (bar_marks(bars_stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
