"""Hard negatives against a comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.hard_negatives import mine, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows, positives=5, negatives=10) -> set[tuple]:
    known = [(i, label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label, _ in rows
             if None not in (i, vector, label) and None not in vector and all(map(math.isfinite, vector))]
    out = set()
    for anchor, label, vector in known:
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i, its) for i, its, other in known if i != anchor)
        for ps, positive, _ in [s for s in scores if s[2] == label][:positives]:
            found = [(-ns, i) for ns, i, its in scores if its != label and 30 * -ps <= 100 * -ns <= 90 * -ps][:negatives]
            out |= {(anchor, positive, rank, i, -ps, ns) for rank, (ns, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("options", [{}, {"sample": 90, "leaf_vectors": 40}])
def test_mine(spark, options):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(0, 6, 600)] + 0.4 * rng.normal(size=(600, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:130] = vectors[100]  # ties
    vectors[200] *= 40
    rows = [(i, vector.tolist(), int(rng.integers(0, 4)), "x") for i, vector in enumerate(vectors)]
    rows += [(1000, None, 1, ""), (1010, [0.5] * 8, None, ""), (1020, [math.nan] * 8, 1, ""), (1030, [0.1, None] * 4, 1, ""),
             (1040, [math.inf] + [0.0] * 7, 1, ""), (1050, [0.0] * 8, 2, ""), (1060, [0.3] * 8, 77, ""), (1070, [0.9, 0.1], 1, "")]
    table = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = [tuple(r) for r in mine(table, F.col("vec_id") % 10 == 0, **options).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_few_vectors(spark):
    for rows in ([], [(0, [0.5, 0.5], 1, "")], [(0, [0.5, 0.5], 1, ""), (1, [0.5, 0.4], 1, ""), (2, [0.2, 0.3], 0, "")]):
        got = mine(whole_vectors(spark.createDataFrame(rows, SCHEMA)), F.col("vec_id") % 10 == 0)
        assert {tuple(r) for r in got.collect()} == expected(rows)
