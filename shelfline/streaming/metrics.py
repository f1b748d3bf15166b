"""Running feed metrics and latest-crawl tracking over the feed read as a stream.

Both jobs keep their state in Spark's state store under the query's checkpoint location, so a
restart continues where it stopped, and their results do not depend on file order or on how files
are split into micro-batches. No watermark is used: no record is ever dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions import lenient_timestamp, lenient_whole_number
from shelfline.operators.normalize import feed_date
from shelfline.sources.tables import TableVersions

METRIC_KINDS = ("files", "records", "distinct_products", "distinct_stores", "null_ids")


def daily_metric_counts(feed_stream: DataFrame) -> DataFrame:
    """A streaming count per ``(feed_date, kind)``.

    Distinct kinds (files, products, stores) pass through streaming de-duplication on
    ``(feed_date, kind, value)`` first, so each value counts once however often it arrives; plain
    kinds (records, NULL ids) count every row. One aggregation follows the union.
    """
    day = feed_date("feed_file").alias("feed_date")
    distinct = feed_stream.select(
        day,
        F.explode(
            F.array(
                F.struct(F.lit("files").alias("kind"), F.col("feed_file").alias("value")),
                F.struct(F.lit("distinct_products").alias("kind"), F.col("id").alias("value")),
                F.struct(F.lit("distinct_stores").alias("kind"), F.col("store_id").alias("value")),
            )
        ).alias("kv"),
    ).select("feed_date", "kv.kind", "kv.value").where(F.col("value").isNotNull()).dropDuplicates(["feed_date", "kind", "value"])
    plain = feed_stream.select(
        day,
        F.explode(
            F.array(
                F.struct(F.lit("records").alias("kind"), F.lit(None).cast("string").alias("value")),
                F.when(F.col("id").isNull(), F.struct(F.lit("null_ids").alias("kind"), F.lit(None).cast("string").alias("value"))),
            )
        ).alias("kv"),
    ).where(F.col("kv").isNotNull()).select("feed_date", "kv.kind", "kv.value")
    return distinct.unionByName(plain).groupBy("feed_date", "kind").agg(F.count(F.lit(1)).alias("n"))


def pivot_metrics(counts: DataFrame) -> DataFrame:
    """``feed_date, files, records, distinct_products, distinct_stores, null_ids`` from kind counts."""
    return counts.groupBy("feed_date").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("bigint").alias(k) for k in METRIC_KINDS]
    )


def start_daily_metrics(feed_stream: DataFrame, table: TableVersions, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep ``table`` equal to the metrics of everything read so far (complete output per batch)."""

    def publish(batch: DataFrame, epoch: int) -> None:
        table.publish(pivot_metrics(batch), tag=f"e{epoch}")

    return (
        daily_metric_counts(feed_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def latest_crawls(feed_stream: DataFrame) -> DataFrame:
    """Per non-NULL id, the record with the latest crawl time (NULL times lose; ties go to the later
    record in source order), as a streaming aggregate of one ``max`` over an ordered struct."""
    event = lenient_timestamp("crawled")
    ranked = F.struct(
        event.isNotNull().alias("has_time"),
        event.alias("crawled_at"),
        F.col("feed_file"),
        F.col("feed_pos"),
        F.col("store_id"),
        lenient_whole_number("discounted_price").alias("discounted_price"),
    )
    return (
        feed_stream.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(ranked).alias("w"))
        .select("id", "w.store_id", "w.crawled_at", "w.discounted_price", "w.feed_file")
    )


def start_latest_crawls(feed_stream: DataFrame, table: TableVersions, checkpoint: str, **trigger) -> StreamingQuery:
    def publish(batch: DataFrame, epoch: int) -> None:
        table.publish(batch, tag=f"e{epoch}")

    return (
        latest_crawls(feed_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
