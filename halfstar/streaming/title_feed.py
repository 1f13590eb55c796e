"""Continuous application of delivered catalogue lines.

Usable lines feed an aggregation that keeps, per item, the latest delivered
version (latest delivery time, then larger line number); as that maximum
does not depend on the order lines are read in, neither does the result.
Each batch appends the updated versions to a change table, and the current
catalogue is the base catalogue with every item's latest version applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators import feeds
from halfstar.streaming.batches import merge_batches, read_batches, write_batch

_VERSIONS = "item_id bigint, v struct<received_at: timestamp, line_no: bigint, title: string, genres: string>"


@dataclass(frozen=True)
class CatalogueFolders:
    root: str

    @property
    def versions(self) -> str:
        return f"{self.root}/title_versions"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("item_id").agg(F.max("v").alias("v"))


def start_title_upsert(lines: DataFrame, folders: CatalogueFolders, available_now: bool = True, interval: str | None = None) -> list[StreamingQuery]:
    """Start the quarantine and latest-version queries over a stream of catalogue lines."""
    checked = feeds.checked_title_lines(lines)
    bad = checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    writer = (
        bad.writeStream.format("parquet")
        .option("path", folders.quarantine)
        .option("checkpointLocation", folders.checkpoint("quarantine"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    q_bad = writer.start()

    usable = checked.where(F.col("reason").isNull())
    latest = usable.groupBy("item_id").agg(F.max(F.struct("received_at", "line_no", "title", "genres")).alias("v"))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folders.versions, batch_id)
        merge_batches(batch.sparkSession, folders.versions, _VERSIONS, batch_id, _latest)

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", folders.checkpoint("versions")).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return [q_bad, writer.start()]


def current_catalogue(spark: SparkSession, titles: DataFrame, folders: CatalogueFolders) -> DataFrame:
    """The base catalogue with each item's latest delivered version applied."""
    latest = _latest(read_batches(spark, folders.versions, _VERSIONS))
    versions = latest.select(
        "item_id",
        F.col("v.title").alias("title"),
        F.when(F.col("v.genres") == "", F.lit(None).cast("string")).otherwise(F.col("v.genres")).alias("genres"),
    )
    return feeds.upsert_titles(titles, versions)
