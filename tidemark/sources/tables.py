"""Parquet tables of a data folder, and the stored bar table check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from tidemark import settings as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or no rows where nothing is stored yet.  Any other
    failure to read it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


VALIDATION_SCHEMA = StructType([
    StructField("ok", BooleanType(), False),
    StructField("missing", ArrayType(StringType(), False), False),
    StructField("rows", LongType(), False),
])


def validate_bars_table(spark: SparkSession, path: str) -> DataFrame:
    """One row: ok, the required columns the table lacks (in required order)
    and its row count.  An absent table lacks every column and has 0 rows."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([(False, list(S.REQUIRED_BAR_COLUMNS), 0)], VALIDATION_SCHEMA)
    present = set(df.columns)
    missing = [c for c in S.REQUIRED_BAR_COLUMNS if c not in present]
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        ((F.lit(len(missing)) == 0) & (F.col("rows") > 0)).alias("ok"),
        F.array(*[F.lit(m) for m in missing]).cast(ArrayType(StringType(), False)).alias("missing"),
        F.col("rows").cast("long").alias("rows"),
    )


class BarTableError(RuntimeError):
    """The stored bar table is absent, empty or lacks a required column."""


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """The stored bar table, after checking it; dependent jobs stop here when
    the table is absent, empty or lacks a required column.  The symbol column
    is always read as text, so partition folders such as ``symbol=0700`` keep
    their leading zeros."""
    check = validate_bars_table(spark, path).first()
    if not check["ok"]:
        raise BarTableError(f"bar table {path} unusable: rows={check['rows']} missing={check['missing']}")
    df = spark.read.parquet(path)
    return df.withColumn("symbol", F.col("symbol").cast("string"))


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces a stored table (the combined bars or a prepared training
    table) with ``df``; CSV is written with a header for exchange."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
