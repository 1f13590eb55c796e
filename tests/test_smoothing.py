"""Kernel density and LOESS against direct NumPy calculations."""

import math

import numpy as np
import pytest

from halfstar.operators.histogram import equal_width_histogram, width_histogram
from halfstar.operators.smoothing import gaussian_density, kde_bandwidth, loess_curve


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(0.1, 0.4, 300), 3)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "bias double")
    got = gaussian_density(df, "bias", 64).orderBy("point").toPandas()
    sd = values.std(ddof=1)
    q25, q75 = np.percentile(values, [25, 75])
    h = kde_bandwidth(len(values), sd, q75 - q25)
    assert h == pytest.approx(0.9 * min(sd, (q75 - q25) / 1.34) * len(values) ** -0.2)
    xs = np.linspace(values.min(), values.max(), 64)
    want = np.exp(-0.5 * ((xs[:, None] - values[None, :]) / h) ** 2).sum(axis=1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert got["x"].to_numpy() == pytest.approx(xs, abs=1e-9)
    assert got["density"].to_numpy() == pytest.approx(want, rel=1e-9)


def test_bandwidth_fallbacks():
    assert kde_bandwidth(10, 2.0, 0.0) == pytest.approx(0.9 * 2.0 * 10 ** -0.2)
    assert kde_bandwidth(10, 0.0, 0.0) == pytest.approx(0.9 * 10 ** -0.2)


def test_loess_reproduces_a_quadratic(spark):
    xs = np.arange(1, 201, dtype=float)
    rows = [(float(x), float(2 + 0.5 * x - 0.01 * x * x)) for x in xs]
    got = loess_curve(spark.createDataFrame(rows, "n double, m double"), "n", "m", span=0.2, points=20).toPandas()
    assert len(got) == 20
    fit = 2 + 0.5 * got["x"] - 0.01 * got["x"] ** 2
    assert got["fit"].to_numpy() == pytest.approx(fit.to_numpy(), abs=1e-8)
    assert (got["upper"] >= got["fit"]).all() and (got["lower"] <= got["fit"]).all()


def test_loess_tied_point_is_mean_of_ties(spark):
    rows = [(1.0, float(v)) for v in range(30)] + [(float(x), 3.0) for x in range(2, 60)]
    got = loess_curve(spark.createDataFrame(rows, "n double, m double"), "n", "m", span=0.1, points=10)
    first = got.orderBy("point").first()
    assert first["x"] == 1.0 and first["fit"] == pytest.approx(14.5)


def test_histograms(spark):
    same = spark.createDataFrame([(5.0,)] * 4, "x double")
    rows = equal_width_histogram(same, "x", 50).collect()
    assert [(r["bin"], r["center"], r["n"]) for r in rows] == [(0, 5.0, 4)]
    ratings = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.5,)], "rating double")
    rows = width_histogram(ratings, "rating", 0.5).orderBy("center").collect()
    assert [(r["center"], r["n"]) for r in rows] == [(1.0, 1), (1.5, 0), (2.0, 2), (2.5, 0), (3.0, 0), (3.5, 1)]
    # Bins are right-closed: with w = 0.5, bin 0 holds x <= 0.25 and bin 1 holds (0.25, 0.75].
    spread = spark.createDataFrame([(0.0,), (1.0,), (0.25,), (0.49,), (0.51,)], "x double")
    rows = equal_width_histogram(spread, "x", 3).orderBy("bin").collect()
    assert [(r["bin"], r["n"]) for r in rows] == [(0, 2), (1, 2), (2, 1)]


@pytest.mark.parametrize("value,m", [(0.2, 0.2), (-0.3, 0.3), (0.0, 1.0)])
def test_density_of_equal_values(spark, value, m):
    """Without any spread the bandwidth follows the size of the value, and is that of 1 for zeros."""
    df = spark.createDataFrame([(value,)] * 10, "bias double")
    got = gaussian_density(df, "bias", 8).toPandas()
    h = 0.9 * m * 10 ** -0.2
    assert len(got) == 8 and (got["x"] == value).all()
    assert got["density"].to_numpy() == pytest.approx(1 / (h * math.sqrt(2 * math.pi)), rel=1e-12)


def direct_loess(x, y, span, points, z):
    """Curve and band from the whole smoother matrix, one least-squares fit a row."""
    n, near = len(x), max(1, int(span * len(x)))

    def row(at):
        d = np.abs(x - at)
        h = np.sort(d)[near - 1]
        if h == 0:
            return (d == 0) / (d == 0).sum()
        w = np.clip(1 - (d / h) ** 3, 0, None) ** 3
        degree = min(2, len(np.unique(x[w > 0])) - 1)
        basis = np.vander((x - at) / h, degree + 1, increasing=True)
        return np.linalg.pinv(basis * np.sqrt(w)[:, None])[0] * np.sqrt(w)

    smoother = np.array([row(at) for at in x])
    rss = ((y - smoother @ y) ** 2).sum()
    s = np.sqrt(rss / (n - 2 * np.trace(smoother) + (smoother**2).sum()))
    rows = np.array([row(at) for at in np.linspace(x.min(), x.max(), points)])
    return rows @ y, z * s * np.sqrt((rows**2).sum(axis=1))


def test_loess_band_matches_numpy(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate((np.repeat([1.0, 2.0], 40), np.round(10 ** rng.uniform(0, 2.2, 260))))
    y = 3 + np.log10(x) + rng.normal(0, 0.5, len(x))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (1.0, None)], "n double, m double")
    got = loess_curve(df, "n", "m", span=0.15, points=25).orderBy("point").toPandas()
    fit, half = direct_loess(x, y, 0.15, 25, 1.96)
    assert got["fit"].to_numpy() == pytest.approx(fit, abs=1e-8)
    assert (got["upper"] - got["fit"]).to_numpy() == pytest.approx(half, abs=1e-8)
    assert (got["fit"] - got["lower"]).to_numpy() == pytest.approx(half, abs=1e-8)


def test_loess_without_rows(spark):
    assert loess_curve(spark.createDataFrame([(None, 1.0)], "n double, m double"), "n", "m").count() == 0
