"""Tables stored by day: a write replaces exactly the days that it brings, and readers see all of it or nothing.

Each write puts its rows into a fresh folder with one subfolder per day. A small table, one row per day, then names the
subfolder that holds each day's valid rows. Days that a write doesn't bring are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseboard.sources.sinks import fresh, newest, subfolders

#: From a day as text to the folder with its rows.
Days = dict[str, str]


def valid_days(spark: SparkSession, path: str, before: int | None = None) -> Days:
    """The days of a table, as they were before turn ``before`` if that is given."""
    folder = newest(spark, f"{path}/valid", before)
    return dict(map(tuple, spark.read.parquet(folder).collect())) if folder else {}


def write_parts(df: DataFrame, path: str, turn: int | None = None) -> Days:
    """Store rows with a ``day`` column for a later ``publish`` and tell where each day lies."""
    folder = fresh(f"{path}/rows", turn)
    df.withColumn("_day", F.col("day")).write.partitionBy("_day").parquet(folder)
    return {name.removeprefix("_day="): f"{folder}/{name}" for name in subfolders(df.sparkSession, folder)}


def publish(spark: SparkSession, path: str, days: Days, turn: int | None = None) -> None:
    """Make ``days`` the valid ones."""
    rows = spark.createDataFrame(sorted(days.items()), "day string, folder string")
    rows.coalesce(1).write.parquet(fresh(f"{path}/valid", turn))


def read_parts(spark: SparkSession, folders: Iterable[str], schema: StructType) -> DataFrame:
    """The rows of some days."""
    folders = sorted(folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_days(df: DataFrame, path: str) -> DataFrame:
    """Replace the days that ``df`` has and return their new rows. ``df`` is computed once."""
    spark = df.sparkSession
    written = write_parts(df, path)
    publish(spark, path, valid_days(spark, path) | written)
    return read_parts(spark, written.values(), df.schema)


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All valid rows of a table."""
    return read_parts(spark, valid_days(spark, path).values(), schema)
