"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Vectors become integers, so that scores are exact and ties are real. Anchors and candidates are dealt over a grid of cells:
every anchor meets every candidate in one cell, and a cell holds a bounded number of anchors while its candidates stream by.
Within a cell, tiles of both are multiplied by Strassen's recursion. Each anchor keeps the best scores so far in small heaps,
first one for its positives, then one for the window of scores under each positive. The heaps of all cells are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.texts import small_batches, stored

#: Anchors of one cell, and rows of one tile of either side.
CELL_ANCHORS = 1 << 15
TILE = 1 << 10
#: Products of fewer columns than this aren't split any more.
LEAST_SPLIT = 48
LOWEST = np.iinfo(np.int64).min

FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices by Strassen's seven products; odd sizes are padded with zeros."""
    if min(len(a), len(b), a.shape[1]) < LEAST_SPLIT:
        return a @ b.T
    rows, columns = len(a), len(b)
    a, b = (np.pad(x, [(0, n % 2) for n in x.shape]) if any(n % 2 for n in x.shape) else x for x in (a, b))
    i, j, k = len(a) // 2, len(b) // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    # b is transposed: its rows are the columns of the second factor.
    b11, b21, b12, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1, m2, m3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    m4, m5 = product(a22, b21 - b11), product(a11 + a12, b22)
    m6, m7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j], out[:i, j:] = m1 + m4 - m5 + m7, m3 + m5
    out[i:, :j], out[i:, j:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


class Heaps:
    """The ``most`` best (score, id) of each of ``count`` rows: higher scores first, then smaller ids."""

    def __init__(self, count: int, most: int):
        self.scores = np.full((count, most), LOWEST)
        self.ids = np.full((count, most), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in the allowed cells of ``scores``, a row for each of the heaps ``rows`` and a column for each of ``ids``."""
        most = self.scores.shape[1]
        bar = self.scores[rows, -1]
        if len(ids) > most:  # nothing under the tile's own last place can stay
            bar = np.maximum(bar, np.partition(np.where(allowed, scores, LOWEST), -most, axis=1)[:, -most])
        at, column = np.nonzero(allowed & (scores >= bar[:, None]))
        if not len(at):
            return
        touched, own = np.unique(at, return_inverse=True)
        old = rows[touched]
        heap = np.concatenate([np.repeat(np.arange(len(old)), most), own])
        score = np.concatenate([self.scores[old].ravel(), scores[at, column]])
        found = np.concatenate([self.ids[old].ravel(), ids[column]])
        order = np.lexsort((found, ~score, heap))
        heap = heap[order]
        first = np.searchsorted(heap, np.arange(len(old)))[:, None] + np.arange(most)
        self.scores[old], self.ids[old] = score[order][first], found[order][first]


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones with zeros behind."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


class Cell:
    """The anchors of one cell and their heaps: one for each entry of ``wanted``."""

    def __init__(self, batches: list[pa.RecordBatch], same: bool, most: int, least: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: table.column(name).combine_chunks()
        self.same, self.ids, self.labels = same, column("vec_id").to_numpy(), column("label").to_numpy()
        self.vectors = matrix(column("vector"))
        wanted = column("wanted")
        self.of = np.repeat(np.arange(len(table)), np.diff(wanted.offsets.to_numpy()))
        self.positives = wanted.flatten().field("positive_id").to_numpy(zero_copy_only=False)
        self.high = wanted.flatten().field("score").to_numpy(zero_copy_only=False)
        #: least * positive <= 100 * score, in whole numbers.
        self.low = np.full(len(self.high), LOWEST) if same else -(-least * self.high // 100)
        self.heaps = Heaps(len(self.of), most)

    def meet(self, batch: pa.RecordBatch) -> None:
        """Score candidates against all anchors, tile by tile."""
        ids, labels, vectors = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector"))
        width = max(vectors.shape[1], self.vectors.shape[1])
        widest = int(np.abs(vectors).max(initial=0)) * int(np.abs(self.vectors).max(initial=0)) * width
        if widest > np.iinfo(np.int64).max:
            raise OverflowError("inner products of these vectors don't fit 64 bits")
        vectors, anchors = (np.pad(v, [(0, 0), (0, width - v.shape[1])]) for v in (vectors, self.vectors))
        for i in range(0, len(anchors), TILE):
            heaps = np.arange(*np.searchsorted(self.of, [i, i + TILE]))
            if not len(heaps):
                continue
            for j in range(0, len(vectors), TILE):
                own, other = slice(i, i + TILE), slice(j, j + TILE)
                scores = product(anchors[own], vectors[other])
                alike = self.labels[own, None] == labels[other]
                allowed = alike & (self.ids[own, None] != ids[other]) if self.same else ~alike
                # The n-th heaps of all anchors at a time, so that no row of scores is copied more than once a turn.
                nth = heaps - np.searchsorted(self.of, self.of[heaps])
                for n in range(int(nth.max()) + 1):
                    some = heaps[nth == n]
                    part, fits = scores[self.of[some] - i], allowed[self.of[some] - i]
                    if not self.same:
                        fits = fits & (part >= self.low[some, None]) & (part <= self.high[some, None])
                    self.heaps.offer(some, part, ids[other], fits)

    def found(self) -> pa.RecordBatch:
        heap, place = np.nonzero(self.heaps.scores != LOWEST)
        columns = [self.ids[self.of[heap]], self.positives[heap], self.high[heap], self.heaps.ids[heap, place], self.heaps.scores[heap, place]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [f.split()[0] for f in FOUND.split(", ")])


def best(points: DataFrame, anchors: DataFrame, stripes: int, same: bool, most: int, least: int) -> DataFrame:
    """FOUND: for each anchor and each entry of ``wanted``, the ``most`` best rows with the anchor's label, or with others.

    With other labels, a score lies between ``least`` percent of the wanted entry's score and all of it.
    """
    columns = -(-int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")) // stripes)

    def cells(rows: DataFrame, fixed: Column, every: Column) -> DataFrame:
        return rows.withColumn("_every", F.explode(every)).withColumn("cell", fixed + F.col("_every")).drop("_every")

    stripe = F.pmod(F.xxhash64("vec_id"), F.lit(stripes)).cast("int") * columns
    column = F.pmod(F.hash("vec_id"), F.lit(columns))
    sides = cells(anchors.withColumn("candidate", F.lit(False)), stripe, F.sequence(F.lit(0), F.lit(columns - 1))).unionByName(
        cells(points.withColumn("candidate", F.lit(True)), column, F.sequence(F.lit(0), F.lit(columns * (stripes - 1)), F.lit(columns))),
        allowMissingColumns=True,
    )
    dealt = small_batches(sides).repartitionById(stripes * columns, "cell").sortWithinPartitions("candidate", "vec_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, cell = [], None
        for batch in batches:
            start = int(np.searchsorted(batch.column("candidate").to_numpy(zero_copy_only=False), True))
            if start:
                anchors.append(batch.slice(0, start))
            if anchors and start < len(batch):
                cell = cell or Cell(anchors, same, most, least)
                cell.meet(batch.slice(start))
        if cell:
            yield cell.found()

    heaps = dealt.select("candidate", "vec_id", "label", "vector", "wanted").mapInArrow(run, FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id"))
    return heaps.withColumn("rank", place).where(F.col("rank") <= most)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x), of all rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row")
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.*")


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among rows.

    ``rows`` have vec_id, embedding and label; other columns are ignored. An anchor's positives are the ``positives`` other
    rows of its label with the highest inner products. For each, the negatives are the ``negatives`` highest rows of other
    labels that score between ``least`` percent of the positive and all of it. Ties go to the smaller vec_id.

    Rows without a vec_id, a label or a vector take no part, nor do vectors with a missing or infinite component. Rows that
    repeat a vec_id count once, with the smallest label and vector. Shorter vectors count as having zeros behind. An
    anchor without a positive, or a positive without a negative, has no row.
    """
    points = stored(whole_vectors(rows, scale))
    anchors = points.where(is_anchor)
    stripes = max(1, -(-anchors.count() // CELL_ANCHORS))
    nothing = F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("score"))
    near = best(points, anchors.withColumn("wanted", F.array(nothing)), stripes, True, positives, least)
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("positive_id"), "score")).alias("wanted")  # at most ``positives``
    )
    found = best(points, anchors.join(wanted, "vec_id"), stripes, False, negatives, least)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
