"""Hard negatives against a search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor_id int"


def rows():
    """Made-up vectors for the test, with ties, copies, gaps and odd lengths."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 7))
    own = [(i, (centres[i % 4] + rng.normal(size=7) / 2).astype(np.float32).tolist(), (i % 4 + (i % 5 == 0)) % 4) for i in range(240)]
    own[30] = (30, own[20][1], own[20][2])
    own[31] = (31, own[20][1], own[21][2])
    own[40], own[41], own[42] = (40, None, 1), (41, own[1][1], None), (42, [1.0, None], 2)
    own[43], own[44], own[45] = (43, [1.0, float("nan")], 2), (44, [float("inf")], 2), (45, [], 2)
    own[46] = (46, own[2][1][:3], 0)
    return [*own, own[50], own[50], (None, own[1][1], 1)]


def brute(own, every, positives=5, negatives=5, least=80):
    usable = {}
    for i, vector, label in own:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = ([math.floor(256 * x) for x in vector], label)
    out = []
    for i, (a, label) in usable.items():
        if i % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), j, other) for j, (b, other) in usable.items() if j != i)
            for p, j, _ in [s for s in scores if s[2] == label][:positives]:
                fits = [(n, k) for n, k, other in scores if other != label and least * -p <= 100 * -n <= 100 * -p]
                out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile,cell", [(1 << 10, 1 << 15), (7, 5)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tile, cell):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cell)
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows()], SCHEMA).repartition(5)
    got = sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()))
    assert got == brute(rows(), 10) and got
    assert hard_negatives.mine(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_recursive_product_is_exact():
    rng = np.random.default_rng(4)
    for n, m, k in ((1, 1, 1), (97, 201, 131), (64, 64, 64), (300, 50, 99)):
        a, b = rng.integers(-(1 << 20), 1 << 20, (n, k)), rng.integers(-(1 << 20), 1 << 20, (m, k))
        assert (hard_negatives.product(a, b) == a @ b.T).all()


def test_products_beyond_64_bits_are_refused(spark):
    huge = spark.createDataFrame([(0, [1e15, 1e15], 1), (1, [1e15, 1e15], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(Exception, match="64 bits"):
        hard_negatives.mine(huge, F.col("vec_id") == 0).collect()
