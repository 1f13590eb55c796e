"""Reproducible stratified splits.

Rows are ranked within their stratum by a hash of their values, and the
first ``ceil(p * n)`` rows of each stratum are drawn. The strata are
right-closed intervals between the distinct 0, 25, 50, 75 and 100%
quantiles (linear interpolation) of a numeric column; the first also holds
the minimum.

One scan counts the rows per value and hash prefix, which gives the
quantiles, the size of every stratum and the prefix that holds its rank cut.
Hashes are spread evenly, so the cut lies near the drawn share of their
range; there the same scan counts every hash by itself and so finds the cut
hash too. (Where many copies of a row push the cut elsewhere, the rows of its
prefix are counted by another scan.) As identical rows share a hash, counts
per row group of those copies locate the exact copy, ordered by the row's
position. A row's group and position are its file block and row index
when the input is read straight from Parquet files, so a large input is
never copied; a small input, or one built in memory, is spread over the
cores with ids taken at the scan and written once. Each step aggregates
before it shuffles, so a stratum, a hot key or a group of copies holding a
third of the rows still spreads over many tasks. The result is one boolean
expression of constants, evaluated row by row without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# Bits of the partition index inside monotonically_increasing_id().
_ROW_BITS = 33

# Rows of a file block (2^20) when copies are ordered by file position.
_BLOCK_BITS = 20


def quantile_breaks(df: DataFrame, column: str, probs: Sequence[float] = QUARTILES) -> tuple[list[float], int]:
    """Distinct exact quantiles (linear interpolation) of ``column`` and the row count.

    Spark's exact percentile keeps one counter per distinct value and merges
    them map-side, which is cheap for a column of few distinct values such as
    ratings.
    """
    row = df.agg(
        F.percentile(F.col(column), [float(p) for p in probs]).alias("q"),
        F.count("*").alias("n"),
    ).first()
    if row["n"] == 0:
        return [], 0
    return sorted(set(float(v) for v in row["q"])), int(row["n"])


def weighted_breaks(values: DataFrame, column: str, weight: str, probs: Sequence[float] = QUARTILES) -> list[float]:
    """Distinct exact quantiles (linear interpolation) of ``column``, each row standing for ``weight`` rows."""
    found = values.agg(F.percentile(F.col(column), [float(p) for p in probs], F.col(weight)).alias("q")).first()["q"]
    return sorted(set(float(v) for v in found or []))


def stratum_of(column: str, breaks: Sequence[float]) -> Column:
    """Stratum number (1 upward) of ``column`` for the given breaks."""
    if len(breaks) <= 1:
        return F.lit(1)
    expr = None
    for k in range(1, len(breaks)):
        cond = F.col(column) <= F.lit(breaks[k])
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr


def strata_table(df: DataFrame, column: str, breaks: Sequence[float], weight: str | None = None) -> DataFrame:
    """One row per stratum: stratum, low, high, n (rows in it, 0 for an empty one).

    With ``weight``, each row of ``df`` stands for that many rows.
    """
    spark = df.sparkSession
    if len(breaks) == 1:
        bounds = [(1, breaks[0], breaks[0])]
    else:
        bounds = [(k, breaks[k - 1], breaks[k]) for k in range(1, len(breaks))]
    limits = spark.createDataFrame(bounds, "stratum int, low double, high double")
    rows = F.count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(stratum_of(column, breaks).alias("stratum")).agg(rows.alias("n"))
    return (
        limits.join(counts, "stratum", "left")
        .select("stratum", "low", "high", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def quantile_strata(df: DataFrame, column: str, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """The strata of ``column`` (see ``strata_table``) from one scan of ``df``.

    Rows are counted per distinct value once; the breaks (a percentile
    weighted by those counts, equal to the plain one) and the stratum sizes
    both come from that small table.
    """
    values = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_c")).checkpoint(eager=True)
    breaks = weighted_breaks(values, column, "_c", probs)
    if not breaks:
        return df.sparkSession.createDataFrame([], "stratum int, low double, high double, n bigint")
    return strata_table(values, column, breaks, weight="_c")


def draw_order(salt: str, seed: int = 1) -> Column:
    """Lower-case hex md5 of the salt, the seed and the rating's fields."""
    return F.md5(
        F.concat_ws(
            "|",
            F.lit(salt),
            F.lit(str(seed)),
            F.col("user_id").cast("string"),
            F.col("item_id").cast("string"),
            F.col("ts").cast("string"),
            (F.col("rating") * 2).cast("int").cast("string"),
        )
    )


def _prefix_length(n: int) -> int:
    """Hex digits of the bucket prefix: about sqrt(n) buckets, 1 to 7 digits."""
    if n <= 1:
        return 1
    return max(1, min(7, round(math.log(n, 16) / 2)))


#: Prefix digits for inputs that are not counted first: 4,096 buckets, so a task passes on few counts.
LARGE_DIGITS = 3

#: How far from the drawn share of the hash range single hashes are counted, at
#: least. The cut of n rows misses the share by about 1 / (2 sqrt(n)).
NEAR_CUT = 1 / 256


@dataclass(frozen=True)
class _Cut:
    stratum: int
    prefix: str
    hash: str | None = None
    # The last drawn copy of the cut hash, when only some copies are drawn.
    group: object = None
    index: int | None = None


def _counted(keyed: DataFrame, column: str, p: float, digits: int, near_cut: float) -> DataFrame:
    """Rows (``c``) per value ``_v`` and hash prefix ``_p``; around the share ``p`` of the hash range, per hash ``_full``."""
    ends = 16**digits
    low, high = (round(p * ends) + side * max(1, math.ceil(ends * near_cut)) for side in (-1, 1))
    prefix = F.substring("_h", 1, digits)
    near = prefix.between(f"{max(low, 0):0{digits}x}", f"{min(high, ends - 1):0{digits}x}")
    return keyed.groupBy(F.col(column).alias("_v"), prefix.alias("_p"), F.when(near, F.col("_h")).alias("_full")).agg(
        F.count("*").alias("c")
    )


def _first_rows_predicate(keyed: DataFrame, counts: DataFrame, breaks: Sequence[float], p: float, digits: int) -> Column:
    """Predicate true for the first ceil(p * n_s) rows of every stratum s.

    ``keyed`` holds ``_s`` (stratum), ``_h`` (order hash), and ``_rg`` and
    ``_ri``, the row's group and its position in it, which order copies;
    ``counts`` is its ``_counted`` table.
    """
    counts = counts.withColumn("_s", stratum_of("_v", breaks))
    buckets = counts.groupBy("_s", "_p").agg(F.sum("c").alias("c"), F.count("_full").alias("by_hash"))
    by_stratum = Window.partitionBy("_s")
    running = Window.partitionBy("_s").orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    quota = F.ceil(F.lit(float(p)) * F.sum("c").over(by_stratum))
    level1 = (
        buckets.withColumn("q", quota)
        .withColumn("cum", F.sum("c").over(running))
        .where((F.col("cum") >= F.col("q")) & (F.col("cum") - F.col("c") < F.col("q")))
        .select("_s", "_p", "by_hash", "q", (F.col("cum") - F.col("c")).alias("before"))
        .collect()
    )
    if not level1:
        return F.lit(False)

    cuts: dict[int, _Cut] = {}
    need: dict[int, int] = {}
    for r in level1:
        cuts[r["_s"]] = _Cut(r["_s"], r["_p"])
        need[r["_s"]] = int(r["q"]) - int(r["before"])

    in_cut_bucket = None
    for c in cuts.values():
        cond = (F.col("_s") == c.stratum) & (F.substring("_h", 1, digits) == c.prefix)
        in_cut_bucket = cond if in_cut_bucket is None else in_cut_bucket | cond
    if all(r["by_hash"] for r in level1):
        hashes = counts.select("_s", F.col("_full").alias("_h"), "c")
    else:
        hashes = keyed.select("_s", "_h", F.lit(1).alias("c"))
    per_hash = hashes.where(in_cut_bucket).groupBy("_s", "_h").agg(F.sum("c").alias("c"))
    need_col = F.col("_s")
    need_expr = None
    for s, v in need.items():
        need_expr = F.when(need_col == s, F.lit(v)) if need_expr is None else need_expr.when(need_col == s, F.lit(v))
    running_h = Window.partitionBy("_s").orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    level2 = (
        per_hash.withColumn("need", need_expr)
        .withColumn("cum", F.sum("c").over(running_h))
        .where((F.col("cum") >= F.col("need")) & (F.col("cum") - F.col("c") < F.col("need")))
        .select("_s", "_h", "c", (F.col("need") - (F.col("cum") - F.col("c"))).alias("take"))
        .collect()
    )
    partial = []
    for r in level2:
        s = r["_s"]
        cuts[s] = _Cut(s, cuts[s].prefix, r["_h"])
        if int(r["take"]) < int(r["c"]):
            partial.append((s, r["_h"], int(r["take"])))

    for s, h, take in partial:
        copies = keyed.where((F.col("_s") == s) & (F.col("_h") == h))
        per_group = copies.groupBy("_rg").agg(F.count("*").alias("c"))
        running_g = Window.orderBy("_rg").rowsBetween(Window.unboundedPreceding, 0)
        cut_group = (
            per_group.withColumn("cum", F.sum("c").over(running_g))
            .where((F.col("cum") >= take) & (F.col("cum") - F.col("c") < take))
            .select("_rg", (F.lit(take) - (F.col("cum") - F.col("c"))).alias("take"))
            .first()
        )
        # One group (a file block or an input partition) holds at most one task's rows.
        in_group = copies.where(F.col("_rg") == F.lit(cut_group["_rg"]))
        nth = (
            in_group.select("_ri", F.row_number().over(Window.orderBy("_ri")).alias("rn"))
            .where(F.col("rn") == cut_group["take"])
            .first()
        )
        cuts[s] = _Cut(s, cuts[s].prefix, h, cut_group["_rg"], int(nth["_ri"]))

    # Each cut hash starts with its bucket prefix, so ordering by the full hash
    # alone decides a row: one lookup of its stratum's cut and one comparison.
    # A stratum without a cut (empty) draws nothing, as its lookups are NULL.
    def per_stratum(value) -> Column:
        expr = None
        for c in cuts.values():
            v = F.lit(value(c))
            expr = F.when(F.col("_s") == c.stratum, v) if expr is None else expr.when(F.col("_s") == c.stratum, v)
        return expr

    cut_hash = per_stratum(lambda c: c.hash)
    split = [c for c in cuts.values() if c.index is not None]
    if not split:
        return F.col("_h") <= cut_hash
    # Strata whose cut takes every copy of the cut hash, then the copies drawn
    # in the others: those before the cut copy in (group, position) order.
    whole = per_stratum(lambda c: c.index is None)
    before = None
    for c in split:
        cond = (F.col("_s") == c.stratum) & (
            (F.col("_rg") < F.lit(c.group))
            | ((F.col("_rg") == F.lit(c.group)) & (F.col("_ri") <= F.lit(c.index)))
        )
        before = cond if before is None else before | cond
    return (F.col("_h") < cut_hash) | ((F.col("_h") == cut_hash) & (whole | before))


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-spread on ``key`` over the cluster's cores when it has fewer partitions.

    A small input read from one or two files would otherwise run the hash
    work in one or two tasks; a large input already has enough partitions
    and is left as it is.
    """
    if _is_small(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
    return df


def _is_small(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def file_positions(df: DataFrame) -> DataFrame | None:
    """``df`` with ``_rg`` (a block of its file) and ``_ri`` (row index in the file), or None.

    Available when ``df`` reads Parquet files straight through filters and
    projections. A row keeps both values however the files are split into
    tasks, so every pass over ``df`` orders identical rows the same way. A
    block is the file path and a fixed-width count of 2^20 rows, so ordering
    the copies inside one block never holds more than that many rows.
    """
    block = F.lpad(F.shiftright(F.col("_metadata.row_index"), _BLOCK_BITS).cast("string"), 12, "0")
    try:
        out = df.withColumns(
            {"_rg": F.concat(F.col("_metadata.file_path"), F.lit("#"), block), "_ri": F.col("_metadata.row_index")}
        )
        out.schema  # resolves the metadata columns now, or raises
    except AnalysisException:
        return None
    return out


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def stratified_draw(
    df: DataFrame,
    column: str,
    p: float,
    salt: str,
    seed: int = 1,
    flag: str = "drawn",
    keep: Callable[[DataFrame], DataFrame] = _checkpointed,
) -> DataFrame:
    """``df`` with a boolean ``flag``: the first ceil(p * n) rows of each stratum.

    Rows are ordered by ``draw_order(salt, seed)``; identical rows (which
    are interchangeable) by their position. A large input read from Parquet
    uses each row's file and row index and is only scanned. Otherwise each
    row gets an id at the scan, and ``keep`` materializes the rows with
    their id once, so every pass that locates the cut sees the same ids even
    if the scan is split differently later. The hash is a function of the
    row and is recomputed in each pass, which costs less than writing and
    reading 32 more bytes per row.
    """
    keyed = None if _is_small(df) else file_positions(df)
    digits, near_cut = LARGE_DIGITS, NEAR_CUT
    if keyed is None:
        with_id = keep(spread(df.withColumn("_rid", F.monotonically_increasing_id()), "_rid"))
        n = with_id.count()
        digits, near_cut = _prefix_length(n), max(NEAR_CUT, 4 / math.sqrt(n + 1))
        keyed = with_id.withColumns({"_rg": F.shiftright("_rid", _ROW_BITS), "_ri": F.col("_rid")}).drop("_rid")
    keyed = keyed.withColumn("_h", draw_order(salt, seed))
    counts = _counted(keyed, column, p, digits, near_cut).checkpoint(eager=True)
    breaks = weighted_breaks(counts, column="_v", weight="c")
    keyed = keyed.withColumn("_s", stratum_of(column, breaks))
    pred = _first_rows_predicate(keyed, counts, breaks, p, digits) if breaks else F.lit(False)
    return keyed.withColumn(flag, F.coalesce(pred, F.lit(False))).drop("_rg", "_ri", "_s", "_h")
