"""Session helpers: the recommended configuration, the shared work folder
taken from ``spark.checkpoint.dir``, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when a count proves it has at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Java leaves longer methods uncompiled, and rows of 59 features would make such ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "tidemark", conf: dict | None = None) -> SparkSession:
    """Creates or returns a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def compile_wide_rows(spark: SparkSession) -> None:
    """Lets Java compile the steps over wide rows in a session made elsewhere, too."""
    name = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.set(name, RECOMMENDED_CONF[name])


def configured_checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named in ``spark.checkpoint.dir``, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``; a
    local session without that setting uses a folder inside its warehouse."""
    root = configured_checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_tidemark_work"
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes DataFrame.checkpoint() use the configured shared folder."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)


def materialize(df: DataFrame) -> DataFrame:
    """Writes a (small, reused) frame as a table in the shared checkpoint
    folder and returns it read back, which cuts its lineage: later plans and
    counts read the written files.  Without a configured folder the frame is
    returned as is and recomputed where reused."""
    spark = df.sparkSession
    if configured_checkpoint_root(spark) is None:
        return df
    path = work_dir(spark, "table")
    df.write.parquet(path)
    return spark.read.parquet(path)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Joins ``small`` to ``big``, broadcasting it only when its counted size is
    within ``limit`` rows; beyond that a shuffle join is used (AQE splits skew)."""
    rows = small.count() if known_rows is None else known_rows
    side = F.broadcast(small) if rows <= limit else small
    return big.join(side, on=on, how=how)
