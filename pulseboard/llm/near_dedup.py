"""Near-duplicate documents by word shingles, grouped so that every link counts however long the chain.

1. Every text becomes a set of hashed shingles with MinHash samples and an odd sketch: a bitmap in which each sample
   flips one bit. Texts with one set are one item from here on.
2. Bands of samples bring similar items together. The number of differing sketch bits estimates the similarity of any
   two of them, most precisely when it is high; items that could be near duplicates form a rough group.
3. Within each rough group the full sets decide: two texts are linked if their sets overlap by at least the wanted share.

Steps 2 and 3 compare items in blocks inside tasks and return at most one link per item and block, never all pairs. A
large band or group is spread over the pairs of its blocks. Only labels and links of items travel afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseboard.llm.texts import documents, map_batches, stored, text_or_empty, utf8
from pulseboard.llm.words import WORDS, windows

SHINGLE_WORDS = 5
SIMILARITY = 80
BANDS, BAND_SAMPLES = 30, 5
SKETCH_BITS = 1024
#: Percent of similarity under the wanted one that the sketch may miss by; four standard deviations of its estimate.
MARGIN = 14
SKETCH_BLOCK, SET_BLOCK = 1024, 256

SAMPLES = BANDS * BAND_SAMPLES
_numbers = np.random.default_rng(20).integers(0, 1 << 32, (2, SAMPLES), dtype=np.uint64).astype(np.uint32)
FACTORS, FLIPS = (_numbers[0] | 1)[:, None], _numbers[1][:, None]

SKETCHES = "doc_id long, content long, n_shingles long, item long, bands array<long>, sketch binary"
LINKS = "a long, b long"
#: What separates words in UTF-8 bytes.
BLANKS = " \t\n\r\v\f"


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z in lower case. A shorter text is one run."""
    return np.unique(windows(WORDS.of(text.lower().split()), words))


def item_of(found: np.ndarray) -> int:
    """A number for the set: texts with equal sets are one item."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def samples(found: np.ndarray) -> np.ndarray:
    """For each of SAMPLES hash functions, the smallest value over the set."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, (1 << 32) - 1, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, ((short[at : at + 1024] ^ FLIPS) * FACTORS).min(axis=1), out=least)
    return least


def odd_sketch(least: np.ndarray) -> bytes:
    """A bitmap with a bit flipped for each (hash function, sample)."""
    mixed = (least.astype(np.uint64) + np.arange(SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(
        0xD6E8FEB86659FD93
    )
    odd = np.bincount((mixed >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def similarity(differing: np.ndarray) -> np.ndarray:
    """Estimated similarity in percent from the number of differing sketch bits."""
    share = np.minimum(2 * differing / SKETCH_BITS, 0.999)
    return 100 * (1 + SKETCH_BITS / (4 * SAMPLES) * np.log(1 - share))


def content() -> F.Column:
    """A number for the doc_id and text of a row, which also tells apart rows without a doc_id."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty()).alias("content")


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """One row of SKETCHES per document; an empty set has no bands."""

    arrow = to_arrow_schema(StructType.fromDDL(SKETCHES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "content", "text"))
            for doc_id, number, text in zip(*columns, strict=True):
                found = shingles(text, words)
                row = {"doc_id": doc_id, "content": number, "n_shingles": len(found), "item": None, "bands": [], "sketch": None}
                if len(found):
                    least = samples(found)
                    bands = [hashlib.blake2b(b.tobytes(), digest_size=8).digest() for b in least.reshape(BANDS, -1)]
                    row["item"] = item_of(found)
                    row["bands"] = np.frombuffer(b"".join(bands), np.int64).tolist()
                    row["sketch"] = odd_sketch(least)
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return map_batches(utf8(docs, content()), run, SKETCHES)


def in_block_pairs(keys: DataFrame, data: DataFrame, block: int) -> DataFrame:
    """Bring the ``data`` (item, data) of all items with one key (key, item) together, in groups of bounded size.

    A key with more than ``block`` items is cut into blocks by item, and each pair of its blocks becomes a group of its own,
    so that any two items of a key meet. Keys with one item are dropped before any data moves.
    """
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("item"), blocks).cast("int")
    dealt = keys.join(sizes, "key").select("key", "item", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    group = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select("item", group.alias("group")).join(data, "item").repartition("group").sortWithinPartitions("group", "item")


def connected(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric similarity matrix, the first row that it is connected with."""
    label = np.zeros(len(near), np.int64)
    if near[0].all():
        return label
    open_rows = np.ones(len(near), bool)
    for i in range(len(near)):
        if open_rows[i]:
            reached, front = near[i] & open_rows, near[i] & open_rows
            reached[i] = True
            while front.any():
                front = near[front].any(axis=0) & open_rows & ~reached
                reached |= front
            label[reached] = i
            open_rows &= ~reached
    return label


def linked(rows: DataFrame, alike: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """LINKS that connect the items of each group as far as ``alike`` does; fewer than the group has items.

    ``alike`` tells for all pairs of a group's data whether they are similar, as a square matrix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, data, group, found = [], [], None, ([], [])

        def close() -> None:
            if len(items) > 1:
                for i, first in enumerate(connected(alike(data)).tolist()):
                    if items[first] != items[i]:
                        found[0].append(items[first])
                        found[1].append(items[i])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("group", "item", "data"))
            for number, item, value in zip(*columns, strict=True):
                if number != group:
                    close()
                    items, data, group = [], [], number
                items.append(item)
                data.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])
            found = ([], [])
        close()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])

    return map_batches(rows, run, LINKS).distinct()


def alike_sketches(least: float) -> Callable[[list[bytes]], np.ndarray]:
    """Whether two sketches let a similarity of ``least`` percent seem possible."""
    most = int(np.flatnonzero(similarity(np.arange(SKETCH_BITS)) >= least).max())

    def alike(data: list[bytes]) -> np.ndarray:
        bits = np.frombuffer(b"".join(data), np.uint64).reshape(len(data), -1)
        near = np.empty((len(data), len(data)), bool)
        for at in range(0, len(data), 64):
            near[at : at + 64] = np.bitwise_count(bits[at : at + 64, None] ^ bits).sum(axis=2, dtype=np.uint16) <= most
        return near

    return alike


def alike_sets(percent: int) -> Callable[[list[bytes]], np.ndarray]:
    """Whether two full sets share at least ``percent`` of their union, from counts of common elements."""

    def alike(data: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in data]
        sizes = np.array([len(s) for s in sets])
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        common = np.zeros((len(sets), len(sets)))
        by_column = np.argsort(column, kind="stable")
        cuts = np.searchsorted(column[by_column], np.arange(0, len(values) + 8192, 8192))
        for at, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):  # a slice of the elements at a time
            has = np.zeros((len(sets), min(8192, len(values) - 8192 * at)), np.float32)
            own = by_column[start:end]
            has[row[own], column[own] - 8192 * at] = 1
            common += has @ has.T
        return 100 * common >= percent * (sizes[:, None] + sizes - common)

    return alike


def components(links: DataFrame) -> DataFrame:
    """(item, component) for every linked item: the smallest item that links lead to.

    Each turn hooks every item's larger neighbours, then its smaller ones, to the smallest one, until only stars are left.
    Long chains shrink by a factor per turn.
    """

    def hooked(edges: DataFrame, both: bool) -> DataFrame:
        sides = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        sides = sides.union(sides.select("v", "u")) if both else sides
        least = sides.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        found = sides.join(least, "u")
        moved = found.where("v > u").select("m", "v") if both else found.where("v != m").select("m", "v").union(least.select("m", "u"))
        return moved.toDF("a", "b").where("a != b").distinct()

    edges, before = stored(links), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.groupBy(F.col("b").alias("item")).agg(F.min("a").alias("component"))
        edges, before = stored(hooked(hooked(edges, True), False)), state


def grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(item, doc_id, content, n_shingles, component) of every row; rows of one component are near duplicates.

    Missing, empty and blank texts have no item and no component.
    """
    rows = stored(sketched(docs, words))
    items = rows.where("item is not null").dropDuplicates(["item"])
    sketches = stored(items.select("item", "content", "bands", F.col("sketch").alias("data")))
    banded = sketches.select(F.posexplode("bands").alias("band", "value"), "item")
    keyed = banded.select(F.xxhash64("band", "value").alias("key"), "item")
    close = in_block_pairs(keyed, sketches.select("item", "data"), SKETCH_BLOCK)
    rough = components(linked(close, alike_sketches(percent - MARGIN)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                found = [shingles(text, words) for text in part.column("text").to_pylist()]
                data = pa.array([x.tobytes() for x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(map(item_of, found), pa.int64()), data], ["item", "data"])

    members = rough.select("component", "item").union(rough.select("component", "component")).distinct().toDF("key", "item")
    wanted = sketches.join(members, "item").select("content")
    # Copies go before the join, so that a row with many copies is sent once per task and read once.
    texts = utf8(docs, content()).dropDuplicates(["content"]).join(wanted, "content", "left_semi").select("text")
    full = map_batches(texts, sets, "item long, data binary")
    groups = components(linked(in_block_pairs(members, full, SET_BLOCK), alike_sets(percent)))

    return rows.join(groups, "item", "left").select(
        "item", "doc_id", "content", "n_shingles", F.coalesce("component", "item").alias("component")
    )


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): each document's group of near duplicates, named by its smallest doc_id.

    Two documents are linked if their sets of ``words``-word shingles share at least ``percent`` of their union. ``kept`` is
    true for the document that names its group. Missing, empty and blank texts are linked with nothing and kept.
    """
    rows = grouped(docs, words, percent)
    names = rows.where("item is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(names, "component", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all columns: of the smallest doc_id, if the group has any.

    Rows with a missing, empty or blank text all stay.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "content")
    groups = grouped(docs, SHINGLE_WORDS, SIMILARITY).where("item is not null").groupBy("component")
    kept = groups.agg(F.min(order).alias("least")).select("least.content")
    blank = F.btrim(text_or_empty(), F.lit(BLANKS)) == ""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), content(), blank.alias("blank"))
    # Copies go before the join, within each task first, so that a row with many copies doesn't fill one task.
    distinct = rows.where("not blank").dropDuplicates(["content"]).join(kept, "content", "left_semi")
    return distinct.select("row.*").union(rows.where("blank").select("row.*"))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents, by shingles of four words."""
    return near_duplicates(documents(spark, data_dir), words=4)
