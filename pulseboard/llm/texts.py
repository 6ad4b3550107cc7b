"""Shared helpers of the corpus operators: document texts as bytes, and tables stored once in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseboard.session import checkpoint_dir
from pulseboard.sources.readers import table_path

BATCH_BYTES = 4 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def text_or_empty() -> F.Column:
    """A document's text, a missing one as the empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def small_batches(df: DataFrame) -> DataFrame:
    """Let the session pass at most BATCH_BYTES at once to a Python worker, so that long texts don't fill its memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def utf8(docs: DataFrame, *more: F.Column) -> DataFrame:
    """(doc_id, text) with the text as UTF-8 bytes, then ``more`` and no other column."""
    return small_batches(docs).select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"), *more)


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder, so that a lost executor costs a reread."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` whose workers give Arrow's free memory back after each task; Spark keeps them for the next stages."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(whole, schema)


def map_documents(df: DataFrame, schema: str, each: Callable[[dict], Iterable[dict]]) -> DataFrame:
    """Apply ``each`` (one input row to any number of output rows) in Arrow batches, inside Spark tasks."""
    target = StructType.fromDDL(schema)
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from record_batches((out for row in batch.to_pylist() for out in each(row)), arrow)

    return map_batches(small_batches(df), run, target)


def record_batches(rows: Iterable[dict], schema: pa.Schema, most: int = 4000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most ``most`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)
