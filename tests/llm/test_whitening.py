"""Whitening against NumPy's eigendecomposition of the covariance."""

import math

import numpy as np

from skein.llm.whitening import whitened


def test_equals_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.1, 2, 12)).tolist()
    vectors[5] = vectors[4]
    for v in vectors:
        v[3] = v[2]
    bad = [None, [], [1.0] * 5, [None] + [1.0] * 11, [math.nan] + [1.0] * 11, [math.inf] + [1.0] * 11]
    rows = [(i, v, 1) for i, v in enumerate(vectors + bad)] + [(0, vectors[0], 1), (None, vectors[1], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(7)
    got = whitened(df, components=5).toPandas()
    assert len(got) == 302 * 5 and set(got["n"]) == {299}
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    for k in range(1, 6):
        part = got[(got["component"] == k) & got["vec_id"].notna()].drop_duplicates("vec_id").sort_values("vec_id")
        want = (x - fit.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        sign = np.sign(want[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * want, atol=1e-9)
        assert np.allclose(part["explained"], values[-k] / values.sum(), rtol=1e-9)
        exact = [sum((299 * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
        assert part["deviation"].tolist() == exact
    assert got["identity_error"].max() < 1e-9


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitened(spark.createDataFrame([(1, [0.5, 1.0])] * 3, schema)).count() == 0
    assert whitened(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 2.0])], schema)).count() == 2
