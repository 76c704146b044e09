"""Hard negatives against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import negatives


def _invented(rows):
    """Clustered vectors with many equal scores, whole groups of copies and odd rows."""
    random = np.random.default_rng(rows)
    centres = random.normal(size=(6, 8))
    out = []
    for k in range(rows):
        x = centres[k % 6] + 0.2 * random.normal(size=8)
        out.append((k, [float(v) for v in (x if k % 5 else np.round(x))], int(random.integers(4))))
    out += [(5000 + k, [1.0] * 8, k % 3) for k in range(40)]
    out += [(9000, None, 1), (9010, [1.0, None], 1), (9020, [math.nan] * 8, 1), (9030, [math.inf] * 8, 1),
            (9040, [0.0] * 8, 1), (9050, [0.5, 0.5], 2), (9060, [], 2), (9070, [1.0] * 8, None), (9080, [-3.0] * 8, 3), (None, [1.0] * 8, 1)]
    return out


def _expected(rows):
    usable = {}
    for i, x, label in rows:
        if i is None or x is None or label is None or any(v is None or not math.isfinite(v) for v in x):
            continue
        usable[i] = (label, [math.floor(256 * v) for v in x] + [0] * (8 - len(x)))
    out = set()
    for a, (label, x) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in usable.items() if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            near = [r for r in scored if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
            out |= {(a, p, k + 1, r[1], -s, -r[0]) for k, r in enumerate(near)}
    return out


@pytest.mark.parametrize("blocks", [(4_096, 8_192), (16, 64)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", blocks[0])
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", blocks[1])
    rows = _invented(400)
    # Repeated rows count once; columns that the operator might use itself must not disturb it.
    table = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    found = negatives.hard_negatives(table.withColumn("cell", F.lit(1)), F.col("vec_id") % 10 == 0).collect()
    want = _expected(rows)
    assert len(found) == len(want) > 100
    assert {tuple(r) for r in found} == want


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], "vec_id long, embedding array<double>, label int")
    assert negatives.hard_negatives(table, F.lit(True)).count() == 0
    assert negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0
