"""Deal documents into shards of near equal size with vector bin packing.

Equal texts form a group, so that a shard compresses well and copies can be dropped locally. A group with a large share
of all bytes or rows is split first. Groups are hashed into a fixed number of lots, and the driver places only the lots:
largest first, each on the shard whose residual capacity in bytes, tokens and rows has the highest dot product with it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.texts import documents, small_batches, stored, text_or_empty
from pulseboard.llm.word_ids import tokenizer_file, word_ids

SHARDS = 24
ROW_BYTES = 8
LOTS_PER_SHARD = 256
#: A group over this part of a shard, in bytes or rows, is split.
SPLIT_SHARE = 1 / 32


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each vector of ``sizes``: falling by size, each where its dot product with the room left is highest."""
    if not len(sizes):
        return np.empty(0, np.int64)
    shares = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    room = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        placed[i] = np.argmax(room @ shares[i])
        room[placed[i]] -= shares[i]
    return placed


def shard(docs: DataFrame, shards: int = SHARDS, tokenizer_path: str | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row.

    ``size`` is the text's UTF-8 bytes plus ROW_BYTES. ``slot`` counts rows of a shard from 0 without gaps. A missing text
    counts as empty. Repeated rows get slots of their own. Tokens are those of a word-based tokenizer file.
    """
    text, path = text_or_empty(), tokenizer_path or tokenizer_file("word_bpe_49k.json")

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        encode = word_ids(path).encode
        return texts.map(lambda t: len(encode(t)) // 4)

    rows = stored(
        small_batches(docs).select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            n_tokens(text.cast("binary")).alias("tokens"),
            F.xxhash64(text).alias("group"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).first()
    part = F.greatest(F.col("bytes") / max(total["bytes"] or 0, 1), F.col("n") / max(total["n"], 1)) * shards / SPLIT_SHARE
    # At most 2 * shards / SPLIT_SHARE groups can be that large, whatever the input.
    large = groups.where(part > 1).select("group", F.ceil(part).alias("pieces"))
    split = F.pmod(F.xxhash64("row"), F.coalesce("pieces", F.lit(1)))  # repeated rows are told apart too
    lots = shards * LOTS_PER_SHARD
    rows = rows.join(F.broadcast(large), "group", "left").withColumn("lot", F.pmod(F.xxhash64("group", split), F.lit(lots)))

    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")]
    of_lot = rows.groupBy("lot").agg(*sums).orderBy("lot").toPandas()  # one row per lot, a fixed number
    of_lot["shard"] = place(of_lot[["bytes", "tokens", "n"]].to_numpy(np.float64), shards)
    of_lot["first"] = of_lot.groupby("shard")["n"].cumsum() - of_lot["n"]
    table = [tuple(map(int, x)) for x in of_lot[["lot", "shard", "first"]].itertuples(index=False)]
    places = docs.sparkSession.createDataFrame(table, "lot long, shard int, first long")
    nth = F.row_number().over(Window.partitionBy("lot").orderBy("doc_id", "row"))
    return rows.join(F.broadcast(places), "lot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + nth - 1).alias("slot")
    )


def shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards with near equal bytes."""
    return shard(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
