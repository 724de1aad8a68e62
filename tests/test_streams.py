"""Streams equal the batch jobs across micro-batch splits and restarts."""

from datetime import datetime

from tidemark.plans.reports import high_water_marks
from tidemark.streaming import marks as MS

from tests.helpers import BAR_SCHEMA, bars_df, hourly, utc
from tests.test_ingest import  value


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_bar_marks_survive_a_restart(spark, scratch_dir):
    rows = hourly("AAA", range(10, 30)) + hourly("BBB", range(5, 15))
    rows.append(("CCC", None, 1.0, 1.0, 1.0, 1.0, 1.0, rows[0][1]))
    landing, table, ck = f"{scratch_dir}/in", f"{scratch_dir}/marks", f"{scratch_dir}/ck"
    first, second = rows[:12], rows[12:]
    _land(bars_df(spark, first), landing)
    stream = spark.readStream.schema(BAR_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    MS.start_bar_marks(stream, table, ck).awaitTermination()
    _land(bars_df(spark, second[:10]), landing)
    _land(bars_df(spark, second[10:]), landing)
    stream = spark.readStream.schema(BAR_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    MS.start_bar_marks(stream, table, ck).awaitTermination()
    got = {r["symbol"]: (r["last_ts"], r["rows"]) for r in spark.read.parquet(table).collect()}
    want = {r["symbol"]: (r["last_ts"], r["rows"]) for r in high_water_marks(bars_df(spark, rows)).collect()}
    assert got == want and "CCC" not in got
