"""Queries over the file listing: redeliveries and files that arrive too late.

Lateness follows event-time watermarks. Files land one after another in
``arrived_at`` order; each file's event time is its ``written_at``. Before a
file f lands, the watermark is W(f) - delay, where W(f) is the largest
``written_at`` among files with rows that landed strictly earlier. Rows of f
are late when their hourly window ends at or before that watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.sources.tables import corpus_files, word_lines

# Files are bucketed by arrival minute for the running maximum below.
BUCKET_MICROS = 60_000_000
HOUR_MICROS = 3_600_000_000


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths held by two or more deliveries, with every delivery's file id ascending."""
    files = corpus_files(spark, data_dir)
    grouped = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.sort_array(F.collect_list("file_id")).alias("file_ids")
    )
    return grouped.where(F.col("n_deliveries") >= 2)


def file_watermarks(lines: DataFrame, files: DataFrame, delay_hours: int = 2) -> DataFrame:
    """Per file with rows and a ``written_at``: the watermark in force when it landed.

    W(f) is a running maximum in arrival order. It is computed in two levels so
    that no task sees the whole file list: files are bucketed by arrival
    minute, each bucket's largest ``written_at`` is carried forward over the
    table of buckets (one small row per minute with arrivals), and a window
    within each bucket adds the files that landed earlier in the same minute.
    """
    with_rows = lines.select("file_id").distinct()
    landed = (
        files.where(F.col("written_at").isNotNull())
        .join(with_rows, on="file_id", how="left_semi")
        .select(
            "file_id",
            "written_at",
            "arrived_at",
            F.unix_micros("arrived_at").alias("_at"),
        )
        .withColumn("_bucket", F.floor(F.col("_at") / F.lit(BUCKET_MICROS)))
    )
    per_bucket = landed.groupBy("_bucket").agg(F.max("written_at").alias("_bucket_max"))
    before_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_bucket", F.max("_bucket_max").over(before_bucket).alias("_earlier_buckets"))
    same_bucket = Window.partitionBy("_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    within = landed.withColumn("_earlier_here", F.max("written_at").over(same_bucket))
    joined = within.join(carried, on="_bucket", how="left")
    seen = F.greatest("_earlier_buckets", "_earlier_here")
    watermark = seen - F.expr(f"INTERVAL {int(delay_hours)} HOURS")
    # The end of the UTC hour holding written_at, computed on epoch
    # microseconds so that it does not depend on the session time zone.
    hour = F.lit(HOUR_MICROS)
    window_end = F.timestamp_micros((F.floor(F.unix_micros("written_at") / hour) + 1) * hour)
    return joined.select(
        "file_id",
        "written_at",
        "arrived_at",
        watermark.alias("watermark"),
        F.coalesce(window_end <= watermark, F.lit(False)).alias("late"),
    )


def late_word_files(spark: SparkSession, data_dir: str, delay_hours: int = 2) -> DataFrame:
    """Word files whose rows an hourly stream with this watermark delay drops as too late."""
    marks = file_watermarks(word_lines(spark, data_dir), corpus_files(spark, data_dir), delay_hours)
    return marks.where("late").select("file_id", "written_at", "arrived_at", "watermark")
