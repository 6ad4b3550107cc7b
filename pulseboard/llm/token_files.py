"""Token ids of a corpus as compact files: canonical length-limited Huffman codes in independent blocks.

``write`` stores a folder with two Parquet tables, so that Spark's committers make it safe against lost executors and
any file system that Spark reads can hold it:

- ``codes``: id, bits. The canonical code follows from the code lengths alone.
- ``blocks``: part, block, first (ids in the part before the block), doc_ids, doc_tokens, marks, payload. Documents
  ascend by doc_id over parts and blocks. ``payload`` is the bit stream of the block and ``marks`` holds the bit at which
  every STRIDE-th id starts, so that a reader decodes all strides of a block side by side.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseboard.llm.texts import documents, map_documents, record_batches, stored, utf8
from pulseboard.llm.word_ids import tokenizer_file, word_ids
from pulseboard.session import output_root

END_ID = 2
MAX_BITS = 16
STRIDE = 256
BLOCK_TOKENS = 1 << 18

BLOCKS = (
    "part int, block int, first long, tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "marks array<long>, payload binary"
)
DECODED = "doc_id long, start long, n_tokens long, ids binary"

#: The last codebook that this Python worker has built, beside the ids that it is for.
BOOKS: list[tuple[np.ndarray, "Codebook"]] = []


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol for the least total bits with no code over ``most`` bits (package-merge).

    ``counts`` are positive. A single symbol gets one bit. Raises ValueError if ``most`` bits can't tell them apart.
    """
    n = len(counts)
    if n > 1 << most:
        raise ValueError(f"{n} symbols need more than {most} bits")
    lengths = np.zeros(n, np.int64)
    if n < 2:
        return lengths + 1
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(most):
        items = np.concatenate([leaves, packages])
        by_weight = np.argsort(items, kind="stable")
        levels.append(by_weight < n)
        items = items[by_weight]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Codebook:
    """Canonical codes: symbols ordered by (length, id) take consecutive code words."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        self.ids, self.bits = ids[order].astype(np.uint32), bits[order].astype(np.int64)
        self.most = int(self.bits.max(initial=1))
        spans = np.left_shift(1, self.most - self.bits)  # table entries that start with each code
        codes = (np.cumsum(spans) - spans) >> (self.most - self.bits)
        top = int(ids.max(initial=0)) + 1
        self.code_of, self.bits_of = np.zeros(top, np.uint32), np.zeros(top, np.int64)
        self.code_of[self.ids], self.bits_of[self.ids] = codes, self.bits
        self.next_id, self.next_bits = np.zeros(1 << self.most, np.uint32), np.ones(1 << self.most, np.int64)
        covered = int(spans.sum())
        self.next_id[:covered], self.next_bits[:covered] = np.repeat(self.ids, spans), np.repeat(self.bits, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of the ids and the first bit of every STRIDE-th one."""
        bits = self.bits_of[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        total = int(ends[-1]) if len(ids) else 0
        words = self.code_of[ids].astype(np.int64) << (32 - bits - (starts & 7))
        size = (total >> 3) + 5
        out = np.zeros(size)
        for k in range(4):  # codes never share a bit, so sums of bytes are the same as their union
            out += np.bincount((starts >> 3) + k, (words >> (24 - 8 * k)) & 255, size)
        return out[: (total + 7) // 8].astype(np.uint8).tobytes(), starts[::STRIDE]

    def decode(self, payload: bytes, marks: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a stream. Each step reads the next id of every stride at once."""
        data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        out = np.zeros((len(marks), STRIDE), np.uint32)
        at, last, cut = marks.astype(np.int64), len(window) - 1, np.uint32(32 - self.most)
        for step in range(min(STRIDE, count)):
            entry = (window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> cut
            out[:, step] = self.next_id[entry]
            at = at + self.next_bits[entry]
        return out.ravel()[:count]


def codebook(ids: np.ndarray, bits: np.ndarray) -> Codebook:
    """The codebook of the running file, built once per Python worker."""
    if not BOOKS or BOOKS[0][0] is not ids:
        BOOKS[:] = [(ids, Codebook(ids, bits))]
    return BOOKS[0][1]


def id_blocks(docs: DataFrame, tokenizer_path: str, end_id: int, parts: int) -> DataFrame:
    """BLOCKS of whole documents in ascending doc_id order, with plain ids as ``payload`` and no marks yet."""
    arrow = to_arrow_schema(StructType.fromDDL(BLOCKS))
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        held, sizes, ids, tokens = [], [], [], 0

        def closed() -> dict:
            row = {"part": part, "block": block, "first": first, "tokens": tokens, "payload": stored_ids(b"".join(ids))}
            return row | {"doc_ids": held, "doc_tokens": sizes, "marks": []}

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = word_ids(tokenizer_path).encode(text) + end
                held.append(doc_id)
                sizes.append(len(found) // 4)
                ids.append(found)
                tokens += sizes[-1]
                if tokens >= BLOCK_TOKENS:
                    yield from record_batches([closed()], arrow)
                    block, first = block + 1, first + tokens
                    held, sizes, ids, tokens = [], [], [], 0
        if held:
            yield from record_batches([closed()], arrow)

    in_order = utf8(docs).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return in_order.mapInArrow(run, BLOCKS)


def stored_ids(ids: bytes) -> bytes:
    """Ids for the way between two steps, in 16 bits each if all fit. A first byte tells the width."""
    wide = np.frombuffer(ids, np.uint32)
    return b"\x02" + wide.astype(np.uint16).tobytes() if wide.max(initial=0) < 1 << 16 else b"\x04" + ids


def plain_ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint16 if data[0] == 2 else np.uint32, offset=1)


def id_counts(blocks: DataFrame) -> DataFrame:
    """(id, n): how often each id occurs in the whole corpus, summed within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for payload in batch.column("payload").to_pylist():
                found = np.bincount(plain_ids(payload), minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return blocks.select("payload").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, parts: int | None = None) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to a new folder in ascending doc_id order.

    A missing or empty text is ``end_id`` alone; repeated doc_ids follow one another. The driver holds one count per
    id of the vocabulary and nothing per document. Texts are encoded once.
    """
    spark = docs.sparkSession
    blocks = stored(id_blocks(docs, tokenizer_path, end_id, parts or int(spark.conf.get("spark.sql.shuffle.partitions"))))
    counts = id_counts(blocks).toPandas()
    bits = code_lengths(counts["n"].to_numpy(), max(MAX_BITS, int(len(counts)).bit_length()))
    table = list(zip(counts["id"].tolist(), bits.tolist(), strict=True))
    spark.createDataFrame(table, "id long, bits long").coalesce(1).write.parquet(f"{path}/codes")
    book = spark.sparkContext.broadcast((counts["id"].to_numpy(), bits))

    def encode(row: dict) -> Iterator[dict]:
        payload, marks = codebook(*book.value).encode(plain_ids(row["payload"]))
        yield row | {"payload": payload, "marks": marks.tolist()}

    map_documents(blocks, BLOCKS, encode).write.parquet(f"{path}/blocks")


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a written folder: its ids and the number of ids of all documents before it."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    book = spark.sparkContext.broadcast((codes["id"].to_numpy(), codes["bits"].to_numpy()))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    starts = blocks.groupBy("part").agg(F.sum("tokens").alias("n")).withColumn("before", F.sum("n").over(before))
    rows = blocks.join(F.broadcast(starts.select("part", F.coalesce("before", F.lit(0)).alias("before"))), "part")
    arrow = to_arrow_schema(StructType.fromDDL(DECODED))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = codebook(*book.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = codes.decode(row["payload"], np.array(row["marks"], np.int64), row["tokens"])
                at, start = 0, row["before"] + row["first"]
                docs = []
                for doc_id, n in zip(row["doc_ids"], row["doc_tokens"], strict=True):
                    docs.append({"doc_id": doc_id, "start": start + at, "n_tokens": n, "ids": ids[at : at + n].tobytes()})
                    at += n
                yield from record_batches(docs, arrow)

    return rows.mapInArrow(decode, DECODED)


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to a new folder and return what its files hold, with a checksum of the ids."""
    path = f"{output_root(spark)}/token-files/{uuid.uuid4().hex}"
    write(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"))
    return read(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
