"""Whitening against a direct calculation; all vectors are made up for the tests, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest

from cantera.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, white string"


def direct(vectors):
    """Fixed-point vectors, their deviations and whitened values, by plain matrix algebra."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[: whitening.COMPONENTS]
    deviations = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    return n, deviations, (x - sums / n) @ directions[:, order] / np.sqrt(variances[order])


@pytest.mark.parametrize("spread", [1.0, 3e5])
def test_whitened_vectors_equal_a_direct_calculation(spark, tmp_path, spread):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(1, 3, 20) * spread).astype(np.float32).tolist()
    vectors += vectors[:5] * 20 + [[0.0] * 20]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0] * 3, [1e30] * 20]
    rows = [(i, v, "") for i, v in enumerate(vectors)] + [(None, v, "") for v in odd]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whiten_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    n, deviations, white = direct(vectors)
    assert len(got) == len(vectors) * whitening.COMPONENTS and {r.n for r in got} == {n}
    assert [r.deviation for r in got[:: whitening.COMPONENTS]] == [d if d < 2**63 else None for d in deviations]
    found = np.array([r.whitened for r in got]).reshape(white.shape)
    signs = np.sign((found * white).sum(axis=0))
    assert np.allclose(found, white * signs, atol=1e-6)
    assert max(r.identity_error for r in got) < 1e-9 and sum(r.explained for r in got[: whitening.COMPONENTS]) < 1


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_components(spark, tmp_path, vectors):
    rows = [(i, v, "") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whiten_embeddings(spark, str(tmp_path)).collect() == []


def test_whitening_keeps_the_rows_other_columns(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [0.0, 1.0], "y"), (3, [0.0, 3.0], "z")], "n long, at array<double>, base string")
    model = whitening.fit_whitening(rows, "at", components=1)
    result = whitening.whiten(rows, "at", model).collect()
    assert [(r.n, r.base, len(r.white.whitened)) for r in result] == [(1, "x", 1), (2, "y", 1), (3, "z", 1)]
