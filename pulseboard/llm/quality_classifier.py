"""A quality classifier for texts: a linear support vector machine on naive Bayes features.

A text becomes a set of n-gram indicators, hashed to a fixed number of features. Each indicator is scaled by the log of
how much more often good texts have it than bad ones. A hinge-loss model on these values is fitted by dual coordinate
descent, and its margin is turned into a probability on rows that the fit didn't see.

The model is fitted on at most FIT_ROWS labelled rows, taken by a hash of their doc_id; scoring covers every row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.texts import documents, map_batches, utf8
from pulseboard.llm.words import WORDS, WordHashes, mixed, windows
from pulseboard.sources.readers import table_path

FIT_ROWS = 12_000
#: Texts with more features than this aren't fitted on, so that the sample stays small on the driver.
FIT_FEATURES = 1 << 14
FEATURES = 1 << 18
EPOCHS = 10
COST = 1.0
#: Texts that score at least this much count as good.
THRESHOLD = 0.3
FOLDS = 5

CLASSES = bytes(
    ord("0") if 48 <= b < 58 else ord("A") if 65 <= b < 91 else ord("a") if 97 <= b < 123 or b > 127 else b for b in range(256)
)
REPEATS = re.compile(rb"(.)\1+", re.DOTALL)


class ShapeHashes(WordHashes):
    """From a word to a hash of its shape: runs of capitals, other letters, digits and each mark become one character."""

    def __missing__(self, word: bytes) -> int:
        value = WORDS[REPEATS.sub(rb"\1", word.translate(CLASSES))]
        if len(word) <= 64:
            self[word] = value
        return value


SHAPES = ShapeHashes()


def features(text: bytes) -> np.ndarray:
    """The n-grams that a text has: its words, and runs of one to three word shapes, where a repeated word is a shape of
    its own. Sorted numbers under FEATURES; none for a text without words."""
    words = text.split()
    h, shapes = WORDS.of(words), SHAPES.of(words)
    shapes[1:] = np.where(h[1:] == h[:-1], np.uint64(1), shapes[1:])
    grams = [mixed(h), *(windows(shapes, n) for n in (1, 2, 3))]
    return np.unique((np.concatenate(grams) % np.uint64(FEATURES)).astype(np.uint32))


@dataclass
class Model:
    """``weights`` by feature; margin and score follow from them. A zero slope scores every text the same."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        norm = np.sqrt(np.square(self.ratios[found]).sum())
        return float(self.weights[found].sum() / norm if norm else 0.0) + self.bias

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """log(share of good texts with a feature / share of bad texts with it), smoothed by one text each."""
    p, q = (
        np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == side]), minlength=FEATURES) + 1.0
        for side in (True, False)
    )
    return np.log(p / (good.sum() + 2)) - np.log(q / ((~good).sum() + 2))


def descend(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model by dual coordinate descent, each row scaled to length one."""
    rng = np.random.default_rng(0)
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    values = [ratios[r] / max(np.sqrt(np.square(ratios[r]).sum()), 1e-9) for r in rows]
    sides = np.where(good, 1.0, -1.0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            row, x, side = rows[i], values[i], sides[i]
            gradient = side * (weights[row] @ x + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), COST)  # the row and its constant have length one each
            if new != alpha[i]:
                step = (new - alpha[i]) * side
                weights[row] += step * x
                bias += step
                alpha[i] = new
    return weights, bias


def calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the margins best, by Newton steps."""
    x = np.column_stack([margins, np.ones(len(margins))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * at), -2, 2)
    return float(at[0]), float(at[1])


def fitted(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """A model of labelled rows. Without two rows of each label it scores every text by the share of good ones."""
    if min(good.sum(), (~good).sum()) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))

    def model(of: np.ndarray) -> Model:
        own = [rows[i] for i in of]
        ratios = log_count_ratios(own, good[of])
        weights, bias = descend(own, good[of], ratios)
        return Model(weights * ratios, ratios, bias, 1.0, 0.0)

    # Each label alternates between fitting and calibration, so that both see both labels.
    rank = np.zeros(len(good), np.int64)
    for side in (True, False):
        rank[good == side] = np.arange((good == side).sum())
    apart = rank % 4 == 1
    trial = model(np.flatnonzero(~apart))
    slope, offset = calibrated(np.array([trial.margin(rows[i]) for i in np.flatnonzero(apart)]), good[apart])
    final = model(np.arange(len(rows)))
    final.slope, final.offset = slope, offset
    return final


def held_out(doc_id: Column) -> Column:
    """One document in FOLDS never takes part in fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on up to FIT_ROWS labelled documents that aren't held out, one row per doc_id.

    Rows without a label are left out, and those with more than FIT_FEATURES features. A missing text counts as empty.
    """
    usable = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id")).limit(FIT_ROWS)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), rows], ["doc_id", "quality", "found"])

    rows = utf8(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    small = map_batches(rows, found, "doc_id long, quality int, found binary").where(F.octet_length("found") <= 4 * FIT_FEATURES)
    sample = small.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("found").alias("found")).toPandas().sort_values("doc_id")
    return fitted([np.frombuffer(x, np.uint32) for x in sample["found"]], sample["quality"].to_numpy() == 1)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every document: the probability that it is good. A text without words is scored by the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(features(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_batches(utf8(docs), run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that score at least THRESHOLD, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def good(texts):
        return texts.map(lambda t: shared.value.score(features((t or "").encode())) >= THRESHOLD).astype(bool)

    return docs.where(good("text"))


def quality_classifier_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents by a model of the labelled ones."""
    docs = documents(spark, data_dir)
    scored = score(docs, fit(docs, spark.read.parquet(table_path(data_dir, "labels"))))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
