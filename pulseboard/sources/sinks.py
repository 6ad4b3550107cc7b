"""Sinks whose readers see a whole write or none of it.

Every write goes to a fresh folder. It counts once Spark has put its ``_SUCCESS`` file there, and readers take the newest
folder that counts. So a rerun replaces what the same run wrote before, and one that fails halfway leaves the old rows
readable. Older folders are never touched here; whoever runs the jobs can delete them at any time.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def fresh(path: str, turn: int | None = None) -> str:
    """A new folder below ``path``. Folders sort by ``turn``, by default the time."""
    return f"{path}/{time.time_ns() if turn is None else turn:020d}-{uuid.uuid4().hex[:8]}"


def subfolders(spark: SparkSession, path: str, marker: str = "") -> list[str]:
    """Names of the folders in ``path`` that contain ``marker``, sorted; none if ``path`` doesn't exist."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    top = hadoop.Path(path)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(top):
        return []
    found = [s.getPath() for s in files.listStatus(top) if s.isDirectory()]
    return sorted(p.getName() for p in found if not marker or files.exists(hadoop.Path(p, marker)))


def newest(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The newest complete folder below ``path``, of turns under ``before`` if that is given."""
    names = [n for n in subfolders(spark, path, "_SUCCESS") if before is None or int(n.split("-")[0]) < before]
    return f"{path}/{names[-1]}" if names else None


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table and return its new rows, read back."""
    folder = fresh(path)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_table`` wrote last."""
    folder = newest(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table in {path}")
    return spark.read.parquet(folder)


def run_path(path: str, run_key: str, run_value: str) -> str:
    """The folder of one run."""
    return f"{path}/{run_key}={quote(run_value, safe='')}"


def write_run(df: DataFrame, path: str, run_key: str, run_value: str) -> DataFrame:
    """Write ``df`` as the only valid content of its run and return the written rows, read back.

    A retry replaces what the run wrote before, also with nothing: a run without rows leaves an empty table with
    its columns, not the rows of an earlier attempt.
    """
    folder = fresh(run_path(path, run_key, run_value))
    df.write.parquet(folder)
    return df.sparkSession.read.option("basePath", folder).parquet(folder)


def read_run(spark: SparkSession, path: str, run_key: str, run_value: str) -> DataFrame:
    """The valid rows of one run."""
    folder = newest(spark, run_path(path, run_key, run_value))
    if folder is None:
        raise FileNotFoundError(f"run {run_value} has no complete rows in {path}")
    return spark.read.option("basePath", folder).parquet(folder)


def write_outbox(df: DataFrame, path: str, run_key: str, run_value: str) -> DataFrame:
    """Publish report or alert rows ``(kind, subject, text)`` for one run. The consumer (a chat bot, a mailer)
    takes them with ``read_run``; a retry of the run replaces them instead of sending twice."""
    return write_run(df.select("kind", "subject", "text"), path, run_key, run_value)
