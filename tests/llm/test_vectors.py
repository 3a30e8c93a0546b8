"""Whitening and hard negatives on small made-up embeddings, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import negatives, whitening
from cartwheel.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, x string, score string"


def vectors(n: int, size: int = 12, seed: int = 1) -> list[list[float]]:
    """Vectors of different lengths in groups, some equal to each other."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    found = centres[rng.integers(0, 5, n)] * rng.uniform(0.5, 2, (n, 1)) + rng.normal(size=(n, size)) * rng.choice([0, 0.4], (n, 1))
    return [[float(c) for c in v] for v in found.astype(np.float32)]


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def odd_rows(n: int):
    good = [(i, v, i % 3) for i, v in enumerate(vectors(n))]
    broken = [(1000, None, 1), (1001, [float("nan")] * 12, 1), (1002, [None] * 12, 1), (1003, [float("inf")] * 12, 0), (1004, [1.0], 1), (1005, [], 1)]
    return good + broken + [(1006, good[0][1], None), good[3], good[4], (1007, [0.0] * 12, 1)]


def usable(rows):
    return [(i, np.floor(np.array(v, float) * 256).astype(int), label) for i, v, label in rows
            if v and len(v) == 12 and None not in v and np.isfinite(v).all()]


def test_whitened_values_match_an_eigendecomposition(spark):
    rows = odd_rows(300)
    x = np.array([v for _, v, _ in usable(rows)])
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(0)
    values, components = np.linalg.eigh(np.cov(once.T, bias=True))
    expected = np.abs((x - sums / n) @ components[:, :-5:-1] / np.sqrt(values[:-5:-1]))
    found = whitening.whitened(table(spark, rows)).collect()
    assert len(found) == 4 * len(x)
    of = {(r.vec_id, r.component): r for r in found}
    for (i, own, _), whitened in zip(usable(rows), expected):
        for k in range(4):
            r = of[i, k + 1]
            assert (r.n, r.deviation) == (n, ((n * own - sums) ** 2).sum())
            assert abs(r.whitened) == pytest.approx(whitened[k], abs=1e-9)
            assert r.explained == pytest.approx(values[-1 - k] / values.sum()) and r.identity_error < 1e-10


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whitened(table(spark, [])).count() == 0
    assert whitening.whitened(table(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).count() == 0
    line = whitening.whitened(table(spark, [(i, [float(i), 2.0 * i, 0.0], 0) for i in range(9)])).collect()
    assert {r.component for r in line} == {1} and all(r.explained == pytest.approx(1) for r in line)


@pytest.mark.parametrize("rank", [1, 7, 20])
def test_rotated_factor_gives_eigenvalues(rank):
    part = np.random.default_rng(rank).normal(size=(20, rank)) * 10.0 ** -np.arange(rank).clip(max=5)
    factor = whitening.pivoted_cholesky(part @ part.T)
    columns = whitening.orthogonal_columns(factor)
    assert columns.shape == (20, rank) and np.allclose(columns @ columns.T, part @ part.T)
    lengths = np.linalg.norm(columns, axis=0)
    cosines = columns.T @ columns / np.outer(lengths, lengths) - np.eye(rank)
    assert np.abs(cosines).max() < 1e-13
    assert np.allclose(np.sort(lengths), np.sort(np.linalg.svd(part, compute_uv=False)))


def expected_negatives(rows, anchor, most=5, lowest=80):
    rows = [r for r in rows if r[2] is not None]
    found = set()
    for a, v, label in {r[0]: r for r in rows if anchor(r[0])}.values():
        scores = {}
        for i, w, other in rows:
            if i != a:
                scores[i] = (-int(v @ w), i, other)
        ranked = sorted(scores.values())
        for p, i, _ in [s for s in ranked if s[2] == label][:most]:
            near = [s for s in ranked if s[2] != label and lowest * -p <= 100 * -s[0] <= 100 * -p][:most]
            found |= {(a, i, k, j, -p, -s) for k, (s, j, _) in enumerate(near, 1)}
    return found


def test_negatives_match_brute_force(spark, monkeypatch):
    rows = odd_rows(400)
    for bucket, block, together in ((4096, 512, 64), (50, 7, 3)):
        for name, value in (("BUCKET", bucket), ("BLOCK", block), ("TOGETHER", together)):
            monkeypatch.setattr(negatives, name, value)
        found = negatives.hard_negatives(whole_vectors(table(spark, rows)), F.col("vec_id") % 10 == 0).collect()
        expected = expected_negatives(usable(rows), lambda i: i % 10 == 0)
        assert len(expected) > 300 and len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_negatives_of_few_rows(spark):
    rows = whole_vectors(table(spark, [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 2), (2, [-1.0, 0.0], 1), (3, [0.5, 0.0], 1)]))
    every = F.col("vec_id") == 0
    assert negatives.hard_negatives(rows.limit(0), every).count() == 0
    assert negatives.hard_negatives(rows, every).count() == 0  # 1 scores above both positives
    assert [tuple(r) for r in negatives.hard_negatives(rows, every, highest=250).collect()] == [(0, 3, 1, 1, 32768, 65536)]


def test_only_candidates_within_the_feasible_ranges_are_verified():
    rng = np.random.default_rng(4)
    units = rng.normal(size=(3000, 8))
    units /= np.linalg.norm(units, axis=1)[:, None]
    queries, cosines = units[:40], np.full(40, 0.9)
    order = np.argsort(units.T, axis=1)
    focus = np.argsort(-np.abs(queries), 1)[:, : negatives.FOCUS]
    first, end = negatives._feasible(queries, cosines, focus, np.take_along_axis(units.T, order, 1))
    kept = 0
    for i in range(40):
        left = set.intersection(*(set(order[f, a:b]) for f, a, b in zip(focus[i], first[i], end[i])))
        assert set(np.flatnonzero(units @ queries[i] >= 0.9)) <= left
        kept += len(left)
    assert kept < 0.1 * 40 * 3000
