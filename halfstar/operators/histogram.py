"""Histograms as tables: one row per bin, empty bins included with count 0.

The input is counted per distinct value once, and that table written; the
range of the bins (two scalars, which reach the driver) and the bins
themselves follow from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _value_counts(df: DataFrame, x: Column) -> DataFrame:
    """How many rows (``c``) have each value ``x``, without NULL, written to the checkpoint folder."""
    return df.select(x.alias("x")).where(F.col("x").isNotNull()).groupBy("x").agg(F.count("*").alias("c")).checkpoint()


def _fill_bins(counts: DataFrame, lo_bin: int, hi_bin: int) -> DataFrame:
    spark = counts.sparkSession
    bins = spark.range(lo_bin, hi_bin + 1).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def width_histogram(df: DataFrame, column: str, width: float = 0.5) -> DataFrame:
    """Bins of ``width`` centred on its multiples; centre c holds (c - w/2, c + w/2].

    One row per bin from the smallest to the largest value present: center, n.
    """
    b = F.ceil((F.col("x") - F.lit(width / 2)) / F.lit(width)).cast("int")
    counts = _value_counts(df, F.col(column)).groupBy(b.alias("bin")).agg(F.sum("c").alias("n"))
    rng = counts.agg(F.min("bin").alias("lo"), F.max("bin").alias("hi")).first()
    if rng["lo"] is None:
        return counts.select((F.col("bin") * width).alias("center"), "n")
    filled = _fill_bins(counts, rng["lo"], rng["hi"])
    return filled.select((F.col("bin") * F.lit(width)).alias("center"), "n")


def equal_width_histogram(df: DataFrame, value: Column | str, bins: int) -> DataFrame:
    """``bins`` bins between the smallest and largest value, the first centred on the smallest.

    With lo and hi the extremes and w = (hi - lo) / (bins - 1), a value x
    falls in bin ceil((x - lo) / w - 0.5). When hi = lo every value is in
    bin 0. One row per bin from 0 to the largest bin: bin, center, n.
    """
    x = F.col(value) if isinstance(value, str) else value
    vals = _value_counts(df, x)
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return vals.sparkSession.createDataFrame([], "bin int, center double, n bigint")
    if hi == lo:
        w = 0.0
        b = F.lit(0)
    else:
        w = (hi - lo) / (bins - 1)
        b = F.ceil((F.col("x") - F.lit(lo)) / F.lit(w) - F.lit(0.5)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.sum("c").alias("n"))
    top = counts.agg(F.max("bin").alias("hi")).first()["hi"]
    filled = _fill_bins(counts, 0, top)
    return filled.select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("center"), "n")
