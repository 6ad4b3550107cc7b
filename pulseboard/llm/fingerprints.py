"""Document fingerprints: homomorphic multiset hashes of paragraphs.

A paragraph (a line of the text) hashes to a wide vector. A document's fingerprint is the sum of its paragraphs' vectors,
each cell modulo a power of two. So the order of paragraphs doesn't matter, and adding or deleting one changes a stored
fingerprint by one addition or subtraction. The vector has two parts:

- CELLS cells modulo 2^16: every run of three words of the paragraph adds +1 or -1 to one cell. The cosine between two
  such sums estimates how much of their wording two documents share.
- 4 cells modulo 2^64: a 256-bit hash of the paragraph, so that fingerprints are equal only for equal paragraphs.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseboard.llm.texts import documents, record_batches, utf8
from pulseboard.llm.words import WORDS, mixed

CELLS = 128
RUN = 3
SIZE = 2 * CELLS + 32
NEAR = "doc_id long, n_chars long, edited binary, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint(text: bytes) -> bytes:
    """The sum of the vectors of all lines; an empty text has one empty line."""
    lines = text.split(b"\n")
    words = [line.split() for line in lines]
    sizes = np.array([len(w) for w in words])
    h = WORDS.of([w for line in words for w in line])
    of_line = np.repeat(np.arange(len(lines)), sizes)
    # A run that would cross into the next line stops at the line's end.
    runs = h.copy()
    for k in range(1, min(RUN, len(h))):
        same = of_line[k:] == of_line[:-k]
        runs[:-k] = np.where(same, mixed(runs[:-k]) + h[k:], runs[:-k])
    runs = mixed(runs)
    signs = np.where(runs & np.uint64(CELLS), 1.0, -1.0)
    cells = np.bincount((runs % np.uint64(CELLS)).astype(np.int64), signs, CELLS).astype(np.int64)
    exact = np.frombuffer(b"".join(hashlib.blake2b(x, digest_size=32).digest() for x in lines), np.uint64)
    return cells.astype(np.uint16).tobytes() + exact.reshape(-1, 4).sum(axis=0, dtype=np.uint64).tobytes()


def combined(a: bytes, b: bytes, sign: int = 1) -> bytes:
    """The fingerprint after adding the paragraphs of ``b`` to ``a``, or after deleting them with sign -1."""
    parts = []
    for kind, at in ((np.uint16, slice(0, 2 * CELLS)), (np.uint64, slice(2 * CELLS, SIZE))):
        x, y = np.frombuffer(a[at], kind), np.frombuffer(b[at], kind)
        parts.append((x + y if sign > 0 else x - y).tobytes())
    return b"".join(parts)


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common wording, 0 to 1; equal fingerprints give 1."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(f[: 2 * CELLS], np.int16).astype(np.float64) for f in (a, b))
    norm = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / norm))) if norm else 0.0


def beside_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """(part, tail, doc_id, text) sorted so that every document is followed by the next one in ascending doc_id.

    Cut points between ranges are doc_ids of the table. The document at a cut point goes to the range before it too, as
    its ``tail``, and the first of all documents follows the last one. One shuffle moves each text once.
    """
    rows = utf8(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    least, cuts = rows.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 20 * parts)).first()
    cuts = np.unique(np.array([c for c in cuts or [] if c > least], np.int64))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        """The number of a document's range, and ~number of each range whose tail it is."""
        own = np.searchsorted(cuts, ids, side="right")
        at_cut = np.isin(ids, cuts)
        last = len(cuts)
        return pd.Series(
            [
                [int(p)] + [~int(p - 1)] * bool(c) + [~last] * (i == least)
                for p, c, i in zip(own, at_cut, ids, strict=True)
            ]
        )

    placed = rows.select(F.explode(places("doc_id")).alias("place"), "doc_id", "text")
    keyed = placed.select(
        F.when(F.col("place") < 0, F.bitwise_not("place")).otherwise(F.col("place")).alias("part"),
        (F.col("place") < 0).alias("tail"),
        "doc_id",
        "text",
    )
    return keyed.repartitionById(parts, "part").sortWithinPartitions("part", "tail", "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, the next one, and an edited text that ends like the next one begins.

    The edited text has its last quarter of code points replaced by as many from the start of the next document, or by
    all of them if it is shorter. A missing text counts as empty; repeated rows follow one another. A missing doc_id
    comes first in the order.
    """
    arrow = to_arrow_schema(StructType.fromDDL(NEAR))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            held = part = None
            for batch in batches:
                columns = (batch.column(c).to_pylist() for c in ("part", "tail", "doc_id", "text"))
                for number, tail, doc_id, text in zip(*columns, strict=True):
                    now = (doc_id, text.decode(), fingerprint(text))
                    if held and number == part:
                        yield compared(*held, *now[1:])
                    held, part = None if tail else now, number

        yield from record_batches(rows(), arrow, 1000)

    return beside_next(docs).mapInArrow(compare, NEAR)


def compared(doc_id: int, text: str, own: bytes, following: str, next_own: bytes) -> dict:
    """One document beside its edited text and the next document."""
    replaced = len(text) // 4
    edited = (text[: len(text) - replaced] + following[:replaced]).encode()
    changed = fingerprint(edited)
    return {
        "doc_id": None if doc_id == -(1 << 63) else doc_id,
        "n_chars": len(text),
        "edited": edited,
        "fingerprint": base64.b64encode(own).decode(),
        "edited_fingerprint": base64.b64encode(changed).decode(),
        "near_edited": likeness(own, changed),
        "near_next": likeness(own, next_own),
    }


def fingerprints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with the likeness between them."""
    compared_rows = compare_with_edits(documents(spark, data_dir))
    return compared_rows.withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")
