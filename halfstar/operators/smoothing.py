"""Smoothed summaries as tables: Gaussian kernel density and a LOESS curve.

Values are first collapsed to their distinct values with counts. For the
density each of them contributes to every grid point through an array it
expands map-side, and a partial aggregate sums the contributions, so no task
holds more than one partition of values plus one grid of sums. For the curve
the tasks share out the points at which a local fit is made.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.quantiles import exact_quantiles


def kde_bandwidth(n: int, sd: float | None, iqr: float | None, value: float = 0.0) -> float:
    """0.9 * m * n^(-1/5), m = min(sd, iqr / 1.34), or sd where that is 0.

    Where sd is 0 too, all values are equal: m is then the size of that
    ``value``, and 1 if it is 0.
    """
    sd = sd or 0.0
    iqr = iqr or 0.0
    spread = min(sd, iqr / 1.34)
    return 0.9 * (spread if spread > 0 else sd or abs(value) or 1.0) * n ** (-0.2)


def gaussian_density(df: DataFrame, column: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of the non-NULL ``column`` at ``points`` evenly spaced values.

    Returns point (1 upward), x and density, the exact average over all
    values b of phi((x - b) / h) / h.
    """
    # One value per input row, read by several passes: materialized once.
    vals = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v")).checkpoint(eager=True)
    st = vals.agg(
        F.count("*").alias("n"),
        F.stddev_samp("v").alias("sd"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    ).first()
    n = st["n"]
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    q25, q75 = exact_quantiles(vals, "v", [0.25, 0.75])
    iqr = q75 - q25
    lo, hi = st["lo"], st["hi"]
    h = kde_bandwidth(n, st["sd"] if hi > lo else 0.0, iqr, hi)
    step = (hi - lo) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    distinct = vals.groupBy("v").agg(F.count("*").alias("c"))
    contrib = distinct.select(
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(points - 1)),
                lambda k: F.col("c")
                * F.exp(F.lit(-0.5) * F.pow((F.lit(lo) + k * F.lit(step) - F.col("v")) / F.lit(h), 2)),
            )
        ).alias("k", "w")
    )
    sums = contrib.groupBy("k").agg(F.sum("w").alias("s"))
    return sums.select(
        (F.col("k") + 1).cast("int").alias("point"),
        (F.lit(lo) + F.col("k") * F.lit(step)).alias("x"),
        (F.col("s") * F.lit(norm)).alias("density"),
    )


class LocalQuadratic:
    """Local quadratic fits to observations given by distinct, sorted ``x`` with counts and sums of y."""

    def __init__(self, x: np.ndarray, count: np.ndarray, total: np.ndarray, near: int):
        self.x, self.count, self.total, self.near = x, count, total, near
        self.before = np.concatenate(([0], np.cumsum(count)))

    def _radius(self, at: float) -> float:
        """Distance to the observation that is the ``near``-th nearest one."""

        def enough(distance: float) -> bool:
            first = np.searchsorted(self.x, at - distance, side="left")
            return self.before[np.searchsorted(self.x, at + distance, side="right")] - self.before[first] >= self.near

        middle = int(np.searchsorted(self.x, at))
        found = max(abs(at - self.x[0]), abs(self.x[-1] - at))
        for places in (range(middle - 1, -1, -1), range(middle, len(self.x))):
            low, high = 0, len(places)  # distances grow along the places
            while low < high:
                step = (low + high) // 2
                low, high = (low, step) if enough(abs(self.x[places[step]] - at)) else (step + 1, high)
            if low < len(places):
                found = min(found, abs(self.x[places[low]] - at))
        return float(found)

    def at(self, at: float) -> tuple[float, float, float]:
        """The fit at a point, the squared length of its weights, and its weight on an observation at the point itself."""
        radius = self._radius(at)
        if radius == 0:
            place = int(np.searchsorted(self.x, at))
            return self.total[place] / self.count[place], 1 / self.count[place], 1 / self.count[place]
        # Rounding may push the outermost value just outside; its weight is 0 anyway.
        part = slice(np.searchsorted(self.x, at - radius), np.searchsorted(self.x, at + radius, side="right"))
        u = (self.x[part] - at) / radius
        tricube = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
        used = tricube > 0
        u, tricube, count, total = u[used], tricube[used], self.count[part][used], self.total[part][used]
        weight = tricube * count
        m0, m1, m2, m3, m4 = (float((weight * u**k).sum()) for k in range(5))
        cubic = m0 * (m2 * m4 - m3 * m3) - m1 * (m1 * m4 - m2 * m3) + m2 * (m1 * m3 - m2 * m2)
        square = m0 * m2 - m1 * m1
        if len(u) >= 3 and abs(cubic) > 1e-12 * m0**3:
            a0, a1, a2 = (m2 * m4 - m3 * m3) / cubic, -(m1 * m4 - m2 * m3) / cubic, (m1 * m3 - m2 * m2) / cubic
        elif len(u) >= 2 and abs(square) > 1e-12 * m0**2:
            a0, a1, a2 = m2 / square, -m1 / square, 0.0
        else:
            a0, a1, a2 = 1 / m0, 0.0, 0.0
        own = tricube * (a0 + a1 * u + a2 * u * u)
        return float((own * total).sum()), float((own * own * count).sum()), a0 if (u == 0).any() else 0.0


def _fits(curve: LocalQuadratic, low: float, step: float, points: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Fit at the grid points, numbered from 0, and at every distinct x, numbered after them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = [low + k * step if k < points else curve.x[k - points] for k in batch["id"]]
            fits = [curve.at(float(x)) for x in at]
            yield pd.DataFrame({"k": batch["id"], "x": at}).join(pd.DataFrame(fits, columns=["fit", "l2", "leverage"]))

    return run


def loess_curve(
    df: DataFrame,
    x: str,
    y: str,
    span: float = 0.1,
    points: int = 80,
    z: float = 1.96,
) -> DataFrame:
    """Local quadratic regression of ``y`` on ``x`` at ``points`` evenly spaced x values.

    At each point x0 the nearest q = floor(span * n) observations get
    tricube weights (1 - (d / h)^3)^3, h being the distance to the q-th
    nearest one, and a weighted quadratic in (x - x0) / h is fitted; the fit
    at x0 is its intercept. Fewer than three distinct weighted x values lower
    the degree; h = 0 gives the mean of the tied observations.

    The band is fit +/- z * s * ||l||, where l holds the fit's weights on the
    observations and s^2 is the residual variance of the curve,
    RSS / (n - 2 tr(L) + tr(L'L)). The curve is fitted at every distinct x
    too, which gives the residuals and the rows of the smoother matrix L.

    Returns point, x, fit, lower, upper and se. The distinct x values go to
    every task. ``x`` is meant to hold counts: those of N ratings take at
    most sqrt(2 N) different values.
    """
    spark = df.sparkSession
    obs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    by_x = obs.groupBy("x").agg(
        F.count("*").alias("c"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy")
    ).toPandas().sort_values("x")
    n = int(by_x["c"].sum())
    if n == 0:
        return spark.createDataFrame([], "point int, x double, fit double, lower double, upper double, se double")
    near = max(1, min(n, int(math.floor(span * n))))
    xs = by_x["x"].to_numpy()
    low, step = float(xs[0]), float(xs[-1] - xs[0]) / (points - 1) if points > 1 else 0.0
    curve = LocalQuadratic(xs, by_x["c"].to_numpy(), by_x["sy"].to_numpy(), near)
    size = points + len(xs)
    tasks = min(size, max(spark.sparkContext.defaultParallelism, size // 1000))
    fits = spark.range(0, size, 1, tasks).mapInPandas(
        _fits(curve, low, step, points), "k long, x double, fit double, l2 double, leverage double"
    ).toPandas().sort_values("k")

    grid, own = fits[:points], fits[points:]
    count, fit = by_x["c"].to_numpy(), own["fit"].to_numpy()
    rss = float((by_x["syy"].to_numpy() - 2 * fit * by_x["sy"].to_numpy() + count * fit**2).sum())
    freedom = n - 2 * float((count * own["leverage"].to_numpy()).sum()) + float((count * own["l2"].to_numpy()).sum())
    s = math.sqrt(max(rss, 0.0) / freedom) if freedom > 1e-9 * n else float("nan")
    rows = [
        (int(r.k) + 1, r.x, r.fit, r.fit - z * s * math.sqrt(r.l2), r.fit + z * s * math.sqrt(r.l2), s * math.sqrt(r.l2))
        for r in grid.itertuples()
    ]
    return spark.createDataFrame(rows, "point int, x double, fit double, lower double, upper double, se double")
