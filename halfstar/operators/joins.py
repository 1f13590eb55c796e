"""Joins of a large row set to a lookup table.

A lookup table is broadcast only after its row count is known and its
estimated size fits the session's broadcast threshold. Otherwise the join
shuffles both sides: keys with more rows than one task should hold are found
first and their rows split into parts, each of which meets a copy of the
key's table row. A task holds its share of the table and streams the rows
past it, so the rows are neither sorted nor spilled unless a caller wants them
in the order of their keys.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.workspace import tasks_for

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_limit_bytes(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (-1 when broadcasts are off)."""
    text = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b").strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if not m:
        return 10 << 20
    value = int(m.group(1))
    return value if value < 0 else value * _UNITS.get(m.group(2), 1)


def fits_broadcast(spark: SparkSession, n_rows: int, row_bytes: int) -> bool:
    limit = broadcast_limit_bytes(spark)
    return limit >= 0 and n_rows * row_bytes <= limit


#: Rows of one key that a single task of a shuffle join may get.
HOT_KEY_ROWS = 4_000_000

#: The hot keys themselves are broadcast up to this size; they are few, since each has many rows.
HOT_TABLE_BYTES = 64 << 20

#: Groups of keys counted before single keys are.
KEY_GROUPS = 1 << 16

_PART = "__part"


def _on_keys(left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: Sequence[str], how: str) -> DataFrame:
    """Join on columns of the same names, NULL matching NULL for those in ``null_safe``; the left ones stay."""
    if not null_safe:
        return left.join(right, list(on), how)
    renamed = {k: f"__key_{k}" for k in on}
    right = right.select(*[F.col(c).alias(renamed.get(c, c)) for c in right.columns])
    cond = None
    for k in on:
        left_k, right_k = left[k], right[renamed[k]]
        c = left_k.eqNullSafe(right_k) if k in null_safe else left_k == right_k
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*renamed.values())


def _hot_keys(rows: DataFrame, on: Sequence[str], hot_rows: int) -> DataFrame | None:
    """The keys with over ``hot_rows`` rows and their ``__parts``, or None.

    Rows are counted per group of keys first. Single keys are told apart only
    in groups with that many rows, so no task holds a count for every key.
    """
    group = F.pmod(F.xxhash64(*on), F.lit(KEY_GROUPS))
    full = rows.groupBy(group.alias("g")).agg(F.count("*").alias("n")).where(F.col("n") > hot_rows).collect()
    if not full:
        return None
    parts = F.ceil(F.count("*") / hot_rows).cast("int")
    near = rows.where(group.isin([r["g"] for r in full]))
    return near.groupBy(*on).agg(parts.alias("__parts")).where(F.col("__parts") > 1).checkpoint()


def split_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    counted: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> tuple[DataFrame, DataFrame] | None:
    """Both sides with a column ``__part`` to join on besides ``on``, or None where no key has over ``hot_rows`` rows.

    A key's rows are dealt to as many parts as keep each within
    ``hot_rows``, by a hash of the whole row; its table rows are repeated
    once per part. Keys that are NULL are split as well. ``counted`` may give
    rows with the same keys that are cheaper to read than ``rows``.
    """
    hot = _hot_keys(rows if counted is None else counted, on, hot_rows)
    n = 0 if hot is None else hot.count()
    if not n:
        return None
    side = F.broadcast(hot) if n * 64 <= HOT_TABLE_BYTES else hot

    def with_parts(df: DataFrame) -> DataFrame:
        return _on_keys(df, side, on, on, "left").withColumn("__parts", F.coalesce("__parts", F.lit(1)))

    dealt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("__parts")).cast("int")
    rows = with_parts(rows).withColumn(_PART, dealt).drop("__parts")
    table = with_parts(table).withColumn(_PART, F.explode(F.sequence(F.lit(0), F.col("__parts") - 1))).drop("__parts")
    return rows, table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: Sequence[str] = (),
    row_bytes: int = 64,
    table_rows: int | None = None,
    counted: DataFrame | None = None,
    n_ordered: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on the columns ``on``.

    Keys listed in ``null_safe`` match NULL to NULL. ``table_rows`` may give
    the table's row count when the caller knows it; otherwise it is counted.
    ``counted`` is as in ``split_hot_keys``. With ``n_ordered``, the number of
    ``rows``, a shuffle join leaves each task's rows in the order of their keys.
    Rows with the same values looked up then lie together and are packed small
    if moved again.
    """
    n = table.count() if table_rows is None else table_rows
    if fits_broadcast(rows.sparkSession, n, row_bytes):
        return _on_keys(rows, F.broadcast(table), on, null_safe, how)
    split = split_hot_keys(rows, table, on, counted)
    keys = list(on)
    if split is not None:
        rows, table = split
        keys.append(_PART)
    if n_ordered is not None:
        rows = rows.repartition(tasks_for(rows.sparkSession, n_ordered), *keys)
    table = table.hint("shuffle_hash" if n_ordered is None else "merge")
    return _on_keys(rows, table, keys, null_safe, how).drop(_PART)


def rows_not_in(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right``, NULL matching NULL, on all shared columns.

    Unlike ``exceptAll`` this removes every copy of a matched row.
    """
    cols = [c for c in left.columns if c in right.columns]
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left_anti")
