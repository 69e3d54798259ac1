import numpy as np
import pytest

from tripyard.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string, x string, component int"


def rows(spark, vectors):
    """Vectors with columns whose names clash with those of the result."""
    return spark.createDataFrame([(i, v, "n", "x", 1) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_equals_numpy(spark, by_copies):
    draw = np.random.default_rng(4)
    some = (draw.normal(size=(60, 6)) * [5, 3, 2, 1, .5, .1]).astype("f4")
    vectors = [some[i % 60 if i < 150 else 7].tolist() for i in range(400)]
    odd = [None, [], [1.0, 2.0], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [3e38] * 6]
    found = whitening.whiten(whitening.stepped_vectors(rows(spark, vectors + odd)), by_copies=by_copies).collect()
    assert len(found) == 400 * 4
    x = np.floor(np.array(vectors, "f4").astype(float) * 256).astype(np.int64)
    fit = x if by_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for component in range(1, 5):
        own = {r.vec_id: r for r in found if r.component == component}
        expected = (x - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        got = np.array([own[i].whitened for i in range(400)])
        assert np.allclose(got, expected, atol=1e-9) or np.allclose(got, -expected, atol=1e-9)
        assert own[0].explained == pytest.approx(values[-component] / values.sum())
        assert [own[i].deviation for i in range(400)] == ((n * x - sums) ** 2).sum(1).tolist()
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_little_or_no_variance(spark):
    whiten = lambda vectors: whitening.whiten(whitening.stepped_vectors(rows(spark, vectors))).collect()
    assert whiten([]) == [] and whiten([None]) == [] and whiten([[1.0, 2.0]] * 3) == []
    line = whiten([[1.0, 2.0], [2.0, 4.0], [2.0, 4.0], [3.0, 6.0]])
    assert {r.component for r in line} == {1} and len(line) == 4 and line[0].explained == pytest.approx(1)


def test_deviation_beyond_a_bigint_is_null(spark):
    far = [[float(1 << 31), 0.0], [-float(1 << 31), 0.0], [0.0, 1.0]]
    assert {r.deviation for r in whitening.whiten(whitening.stepped_vectors(rows(spark, far))).collect() if r.vec_id < 2} == {None}
