"""Whitening against numpy."""

import numpy as np

from thali.llm.whitening import whiten


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 6)) * [1, 2, 3, 4, 5, 0] + 7
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=4).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(x * 64).astype(int) + 1_000_000
    apart = len(x) * whole - whole.sum(axis=0)
    e, u = np.linalg.eigh((apart / len(x)).T @ (apart / len(x)) / len(x))
    want = (apart / len(x)) @ u[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])
    values = got["whitened"].to_numpy().reshape(300, 4)
    assert np.allclose(np.abs(values), np.abs(want), atol=1e-9)
    assert np.allclose(values.T @ values / 300, np.eye(4)) and got["identity_error"].max() < 1e-9
    assert np.allclose(got["explained"][:4], e[::-1][:4] / e.sum())
    assert [int(d) for d in got["deviation"][::4]] == (apart.astype(object) ** 2).sum(axis=1).tolist()
    assert set(got["n"]) == {300}


def test_repeated_rows_stay_and_vectors_without_variance_go(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [5.0, 5.0, 5.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=2).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in got) == [(1, 1, 3), (1, 1, 3), (2, 1, 3)]
    empty = whiten(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert empty.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and empty.count() == 0
