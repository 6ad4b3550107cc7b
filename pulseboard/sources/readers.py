"""Table readers. Every reader declares its schema, so no job depends on inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.sources import schemas


#: Times in text exports; fractions of a second are optional.
EXPORT_TIME = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """CSV or TSV export with a header row. With a schema, blanks become NULL and timestamps are parsed;
    without one, types are inferred (one extra pass over the file)."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Tab-separated extract with a header row."""
    return read_csv(spark, path, schema, sep="\t")


def read_csv_timestamps(
    spark: SparkSession, path: str, ts_cols: Sequence[str], fmt: str = "yyyy-MM-dd HH:mm:ss", sep: str = ","
) -> DataFrame:
    """Export with every column read as text and the named columns parsed as zone-less timestamps. Blank or
    unparsable values become NULL instead of failing the load, so a validating loader can set them aside."""
    raw = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    parsed = {c: F.try_to_timestamp(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit(fmt)).cast("timestamp_ntz") for c in ts_cols}
    return raw.withColumns(parsed)


def read_export(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Text export with a header row, by a declared schema. A line that doesn't fit it, such as one with a missing column or a
    price that isn't a number, comes whole in ``broken``; its other columns hold what could be read. Store the rows before
    selecting ``broken`` alone, which Spark doesn't read from text."""
    reader = spark.read.option("header", True).option("sep", sep).option("timestampNTZFormat", EXPORT_TIME)
    return reader.option("columnNameOfCorruptRecord", "broken").schema(T.StructType([*schema, T.StructField("broken", T.StringType())])).csv(path)


def sql_scan(spark: SparkSession, query: str, tables: Mapping[str, str | DataFrame]) -> DataFrame:
    """Run Spark SQL over named tables: each name maps to a Parquet path or a DataFrame and is registered as a
    temporary view of this session. The query is planned like any DataFrame: its filters and column lists
    reach the Parquet scans."""
    for name, source in tables.items():
        df = source if isinstance(source, DataFrame) else spark.read.parquet(source)
        df.createOrReplaceTempView(name)
    return spark.sql(query)
