"""Division of rows into shards of nearly equal bytes by sampled splitters.

Keys are sampled with a chance in proportion to their rows' sizes, so the
sample's quantiles cut the key order into ranges of about equal bytes.
Ranges that turn out too large get splitters of their own. Inside a range,
rows are numbered in key order; the ranges' totals then give every row its
place and its byte offset in the whole order, and the offset decides the
shard. All steps are DataFrame operations on the rows' keys and sizes; the
data itself is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from halfstar.llm.batches import written

SAMPLED_KEYS = 8192
RANGE_ROWS = 20_000_000


def _literal(bound: Row) -> Column:
    return F.struct(F.lit(bound["key"]).alias("key"), F.lit(bound["row"]).alias("row"))


def _range_of(bounds: list[Row]) -> Column:
    """The number of bounds at or below the row's place, found by binary search."""
    if not bounds:
        return F.lit(0)
    listed = F.array(*[_literal(b) for b in bounds])
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]

    def step(found: Column, size: Column) -> Column:
        reached = (found + size <= len(bounds)) & (F.get(listed, found + size - 1) <= F.struct("key", "row"))
        return F.when(reached, found + size).otherwise(found)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def _splitters(rows: DataFrame, total: int, parts: int) -> list[Row]:
    """At most parts - 1 bounds that cut the rows into ranges of about equal size, from a size-weighted sample."""
    rate = max(SAMPLED_KEYS, 16 * parts) / max(total, 1)
    chance = F.abs(F.xxhash64("row", "key") % (1 << 30)) / F.lit(float(1 << 30))
    sample = rows.select("key", "row", (F.col("size") * rate).alias("weight")).filter(chance < F.col("weight"))
    order = Window.orderBy("key", "row")
    # A row of more than one sampling step's bytes counts for all of them.
    reached = F.sum(F.greatest("weight", F.lit(1.0))).over(order)
    share = F.sum(F.greatest("weight", F.lit(1.0))).over(Window.partitionBy())
    placed = sample.select("key", "row", F.floor(reached * parts / share).alias("part"))
    first = placed.filter(F.col("part").between(1, parts - 1)).groupBy("part").agg(F.min(F.struct("key", "row")).alias("b"))
    return [r["b"] for r in first.collect()]


def assign_shards(
    documents: DataFrame, shards: int, size: Column, key: str = "doc_id", carried: dict[str, Column] | None = None
) -> DataFrame:
    """Put every row into one of ``shards`` shards so that their sizes are nearly equal.

    Shards follow the order of ``key``: sizes differ by no more than a row's
    size from an equal share. Returns key, size, the ``carried`` columns,
    shard (from 0) and slot (the row's place in its shard, without gaps).
    Null keys come first; rows with equal keys may lie in neighbouring
    shards, so that a key of many rows is divided; an empty table has none.
    """
    carried = carried or {}
    rows = documents.select(
        F.col(key).alias("key"), size.cast("long").alias("size"), F.monotonically_increasing_id().alias("row"),
        F.struct(*[c.alias(n) for n, c in carried.items()], F.lit(0).alias("unused")).alias("carried"),
    )
    rows = written(rows, "sizes")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    bounds = _splitters(rows, total, max(4 * shards, 2 * count // RANGE_ROWS))
    while True:
        bounds = sorted(set(bounds), key=lambda b: (b["key"] is not None, b["key"], b["row"]))
        ranged = rows.withColumn("range", _range_of(bounds))
        ranges = ranged.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).collect()
        overfull = [r for r in ranges if r["rows"] > RANGE_ROWS]
        if not overfull:
            break
        for r in overfull:
            inside = ranged.filter(F.col("range") == r["range"]).withColumn("size", F.lit(1))
            bounds += _splitters(inside, r["rows"], 2 + 2 * r["rows"] // RANGE_ROWS)

    before_rows, before_bytes, offsets = 0, 0, []
    for r in sorted(ranges):
        offsets.append((r["range"], before_rows, before_bytes))
        before_rows, before_bytes = before_rows + r["rows"], before_bytes + r["bytes"]
    offsets = documents.sparkSession.createDataFrame(offsets, "range int, rows_before long, bytes_before long")

    order = Window.partitionBy("range").orderBy("key", "row")
    placed = ranged.select(
        "range", "key", "size", "carried",
        F.row_number().over(order).alias("place"),
        F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("reached"),
    )
    middle = F.col("bytes_before") + F.col("reached") - F.col("size") / 2
    shard = F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int")
    placed = placed.join(F.broadcast(offsets), "range").select(
        "key", "size", "carried", shard.alias("shard"), (F.col("rows_before") + F.col("place")).alias("place")
    )
    placed = written(placed, "places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("key").alias(key), "size", *[F.col(f"carried.{n}").alias(n) for n in carried], "shard",
        (F.col("place") - F.col("first")).alias("slot"),
    )
