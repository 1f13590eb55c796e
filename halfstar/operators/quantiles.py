"""Exact quantiles with linear interpolation, without one task holding every value.

Spark's exact ``percentile`` merges a map of every distinct value into one
final task, which does not hold for a column whose distinct values grow
with the data. Here the value at each needed rank is found in three steps:

1. ``percentile_approx`` gives, for each rank, a value range [lo, hi] that
   must hold it (its rank error is bounded by n / accuracy);
2. one pass counts, per rank, the rows below lo and inside [lo, hi];
3. the rows inside [lo, hi], grouped by value, are a few distinct values
   (about 4 n / accuracy at most, however often each repeats), and a
   running count over them gives the value at the rank; one query does
   this for every rank.

The input is scanned four times; materialize it first when it is costly
to compute.

Quantiles then interpolate between the values at the floor and ceiling of
the position p * (n - 1) exactly as ``percentile`` does. NULL and NaN values
are left out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10000) -> list[float | None]:
    """Quantiles of ``column`` at ``probs`` (0 to 1), equal to ``percentile``'s; None when empty."""
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = vals.count()
    if n == 0:
        return [None for _ in probs]
    positions = [(n - 1) * float(p) for p in probs]
    ranks = sorted({r for pos in positions for r in (math.floor(pos), math.ceil(pos))})
    at = _values_at_ranks(vals, n, ranks, accuracy)
    out = []
    for pos in positions:
        lower, higher = math.floor(pos), math.ceil(pos)
        a, b = at[lower], at[higher]
        out.append(a if lower == higher or a == b else (higher - pos) * a + (pos - lower) * b)
    return out


def _values_at_ranks(vals: DataFrame, n: int, ranks: list[int], accuracy: int) -> dict[int, float]:
    """The value at each 0-based rank of the ascending values."""
    eps = 2.0 / accuracy
    qs = [r / (n - 1) if n > 1 else 0.0 for r in ranks]
    probs = [max(0.0, q - eps) for q in qs] + [min(1.0, q + eps) for q in qs]
    approx = vals.agg(F.percentile_approx("v", probs, accuracy).alias("a")).first()["a"]
    bounds = []
    for i, r in enumerate(ranks):
        lo = approx[i] if probs[i] > 0.0 else None
        hi = approx[len(ranks) + i] if probs[len(ranks) + i] < 1.0 else None
        bounds.append((r, lo, hi))
    counts = vals.agg(
        *[F.count_if(F.col("v") < F.lit(lo)).alias(f"below_{i}") if lo is not None else F.lit(0).alias(f"below_{i}")
          for i, (_, lo, _) in enumerate(bounds)],
        *[F.count_if(_inside(lo, hi)).alias(f"inside_{i}") for i, (_, lo, hi) in enumerate(bounds)],
    ).first()
    ranges = []
    for i, (r, lo, hi) in enumerate(bounds):
        below, inside = int(counts[f"below_{i}"]), int(counts[f"inside_{i}"])
        if not below <= r < below + inside:
            # The sketch's range missed the rank; search all values instead.
            lo, hi, below = None, None, 0
        ranges.append((r, lo, hi, r - below))
    return _values_in_ranges(vals, ranges)


def _inside(lo: float | None, hi: float | None):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("v") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("v") <= F.lit(hi))
    return cond


def _values_in_ranges(vals: DataFrame, ranges: list[tuple[int, float | None, float | None, int]]) -> dict[int, float]:
    """For each (rank, lo, hi, k): the value at 0-based rank k among the values in [lo, hi].

    One query serves every rank: each value inside a range is tagged with
    that range, values are counted per (range, value), and a running count
    per range finds the value; only the few distinct values inside the
    ranges are ranked.
    """
    tags = F.filter(
        F.array(*[F.when(_inside(lo, hi), F.lit(i)) for i, (_, lo, hi, _) in enumerate(ranges)]),
        lambda t: t.isNotNull(),
    )
    k_of = F.lit(None).cast("bigint")
    for i, (_, _, _, k) in enumerate(ranges):
        k_of = F.when(F.col("_t") == i, F.lit(k)).otherwise(k_of)
    running = Window.partitionBy("_t").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        vals.select("v", F.explode(tags).alias("_t"))
        .groupBy("_t", "v")
        .agg(F.count("*").alias("c"))
        .withColumn("cum", F.sum("c").over(running))
        .where(F.col("cum") > k_of)
        .groupBy("_t")
        .agg(F.min("v").alias("v"))
        .collect()
    )
    by_tag = {row["_t"]: row["v"] for row in found}
    return {r: by_tag[i] for i, (r, _, _, _) in enumerate(ranges)}
