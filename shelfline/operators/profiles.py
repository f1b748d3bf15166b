"""Profiles of the raw feed: column statistics, duplicates, conflicts, late crawls, file manifests.

Every profile is a grouping whose first step is a map-side partial aggregate; no profile ships raw
rows of one key, file or day to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions import clean_text, is_blank, is_decimal_number, lenient_timestamp, upper_label, whole_number
from shelfline.operators.normalize import feed_date
from shelfline.spec import RAW_COLUMNS


def column_profile(feed: DataFrame) -> DataFrame:
    """Per column: NULLs, blanks, distinct non-NULL values and the longest value in code points.

    The feed is unpivoted to ``(column_name, value)`` and grouped twice: first by value, which
    collapses repeats map-side, then by column.
    """
    columns = feed.columns
    long = feed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(is_blank("value"), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    return profile.select(
        "column_name",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("blanks").cast("bigint").alias("blanks"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        "max_length",
    )


def duplicate_listing_profile(feed: DataFrame) -> DataFrame:
    """Per landing file: records, kept ids, dropped rows, and how many dropped rows copy their winner.

    Rows are first grouped by (file, id, all 38 raw values), which folds identical copies map-side
    and remembers each payload's first position; the winning payload of an id is the one seen
    first, and its other copies are the identical drops.
    """
    payload = [c for c in RAW_COLUMNS if c != "id"]
    per_payload = feed.groupBy("feed_file", "id", *payload).agg(
        F.count(F.lit(1)).alias("n"), F.min("feed_pos").alias("first_pos")
    )
    per_id = per_payload.groupBy("feed_file", "id").agg(
        F.sum("n").alias("rows"), F.min_by("n", "first_pos").alias("winner_copies")
    )
    per_file = per_id.groupBy("feed_file").agg(
        F.sum("rows").alias("records"),
        F.count(F.lit(1)).alias("kept"),
        F.sum(F.col("winner_copies") - 1).alias("identical"),
    )
    return per_file.select(
        "feed_file",
        F.col("records").cast("bigint").alias("records"),
        F.col("kept").cast("bigint").alias("kept"),
        (F.col("records") - F.col("kept")).cast("bigint").alias("dropped"),
        F.col("identical").cast("bigint").alias("identical"),
        (F.col("records") - F.col("kept") - F.col("identical")).cast("bigint").alias("conflicting"),
    )


def store_attribute_conflicts(feed: DataFrame) -> DataFrame:
    """Stores whose records disagree on cleaned upper-case name or raw city."""
    rows = feed.where(F.col("store_id").isNotNull()).select(
        "store_id",
        F.when(F.col("store_name").isNotNull(), upper_label(clean_text("store_name"))).alias("name_v"),
        F.col("store_location_city").alias("city_v"),
    )
    # Fold repeats of (store, name, city) map-side before counting distinct variants.
    folded = rows.groupBy("store_id", "name_v", "city_v").agg(F.count(F.lit(1)).alias("n"))
    per_store = folded.groupBy("store_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count_distinct("name_v").cast("bigint").alias("name_variants"),
        F.count_distinct("city_v").cast("bigint").alias("city_variants"),
    )
    return per_store.where((F.col("name_variants") > 1) | (F.col("city_variants") > 1))


def late_crawl_records(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Per feed day: records, records crawled before the day, the largest lag in days, unparsed crawls."""
    per_file_day = (
        feed.select("feed_file", F.to_date(lenient_timestamp("crawled")).alias("crawl_date"))
        .groupBy("feed_file", "crawl_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dated = per_file_day.join(files.select("feed_file", "feed_date"), "feed_file", "left")
    late = F.col("crawl_date") < F.col("feed_date")
    return dated.groupBy("feed_date").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("bigint").alias("late_records"),
        F.max(F.when(late, F.datediff("feed_date", "crawl_date"))).cast("int").alias("max_days_late"),
        F.sum(F.when(F.col("crawl_date").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("unparsed"),
    )


def feed_manifest_reconcile(files: DataFrame, feed: DataFrame, formats=("json", "csv")) -> DataFrame:
    """Landing listing against records read: 'unlisted', 'unsupported', 'empty' or 'ok' per file."""
    counts = feed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("records"))
    listed = files.select("feed_file", "feed_date", "landed_at", "file_format", F.lit(True).alias("_listed"))
    j = listed.join(counts, "feed_file", "full")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(~F.col("file_format").isin(*formats), F.lit("unsupported"))
        .when(records == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    landed_late = F.when(F.col("_listed").isNotNull(), F.to_date("landed_at") > F.col("feed_date"))
    return j.select("feed_file", records.alias("records"), status.alias("status"), landed_late.alias("landed_late"))


def daily_price_series(feed: DataFrame) -> DataFrame:
    """Per (id, feed day): records, rows with a number for a price, and the least and greatest price."""
    price = whole_number("discounted_price")
    return (
        feed.where(F.col("id").isNotNull())
        .select(
            "id",
            feed_date("feed_file").alias("feed_date"),
            price.alias("p"),
            F.coalesce(is_decimal_number("discounted_price"), F.lit(False)).alias("priced"),
        )
        .groupBy("id", "feed_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if("priced").alias("priced"),
            F.min(F.when(F.col("priced"), F.col("p"))).alias("min_price"),
            F.max(F.when(F.col("priced"), F.col("p"))).alias("max_price"),
        )
    )
