"""Structured Streaming jobs over feed files as they land.

Each job reads the distributors' feed files as file streams with the feeds'
declared schemas (no inference), runs the same mapping as the batch marts
and keeps its progress in a checkpoint folder, so a stop and restart
resumes where it left off: every input file is processed exactly once, and
a micro-batch replayed after a crash rewrites its own output instead of
adding to it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlane.functions.text import fold
from martlane.operators.grouping import one_label_per_group
from martlane.operators.keys import fixed_splits
from martlane.plans import positions as pos
from martlane.plans import sales_mart as sm
from martlane.sources.feeds import APL_SALES, APL_STOCK, KFTD_SALES, KFTD_STOCK, ddl_schema
from martlane.sources.tables import (COMPRESSION, Scratch, checkpoint_root, latest_batch_version,
                                     point_table, write_batch_version)

# Sales numbers of one micro-batch start at batch id times this block size.
BATCH_NUMBER_BLOCK = 1_000_000_000_000
# Consecutive lines of a landed file that one task puts in order.
RANGE_LINES = 100_000


def state_folder(spark: SparkSession, job: str, *sources: str) -> str:
    """Default folder for a streaming job's checkpoint and outputs: under the
    shared checkpoint root, named by the job and its sources, so rerunning
    the same job on the same sources resumes it."""
    digest = hashlib.sha1("|".join(sources).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/martlane-streams/{job}-{digest}"


def read_feed_stream(spark: SparkSession, pattern: str, feed) -> DataFrame:
    """A file stream of one feed's Parquet files, read with its declared schema."""
    return spark.readStream.schema(ddl_schema(feed.schema)).parquet(pattern)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def sales_mart_stream(spark: SparkSession, apl_pattern: str, kftd_pattern: str,
                      output_dir: str | None = None) -> DataFrame:
    """Load sales feed files into the sales mart as they arrive.

    Every micro-batch is mapped like the batch build; quarantined rows go to a
    side folder. Good rows are numbered from ``batch_id * 10**12 + 1``, so
    numbers are unique and positive across batches (not gap-free), and the
    batch is written to its own ``batch_id=`` folder, replaced whole if the
    batch is replayed. Returns the mart as loaded so far.
    """
    base = output_dir or state_folder(spark, "sales-mart", apl_pattern, kftd_pattern)
    apl = sm.map_to_mart(sm.prepare_sales(read_feed_stream(spark, apl_pattern, APL_SALES),
                                          APL_SALES), APL_SALES).withColumn("_rank", F.lit(0))
    kftd = sm.map_to_mart(sm.prepare_sales(read_feed_stream(spark, kftd_pattern, KFTD_SALES),
                                           KFTD_SALES), KFTD_SALES).withColumn("_rank", F.lit(1))
    flagged = apl.unionByName(kftd).withColumn("failed_column", sm.failed_text_column())

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        scratch = Scratch(session, "stream-sales")
        try:
            staged = batch.persist()
            staged.where(F.col("failed_column") != "").drop("_rank").write.mode("overwrite") \
                .parquet(f"{base}/quarantine/batch_id={batch_id}", compression=COMPRESSION)
            good = staged.where(F.col("failed_column") == "")
            with fixed_splits(session):
                keyed = sm.add_sales_keys(good, scratch, start=batch_id * BATCH_NUMBER_BLOCK + 1)
                keyed.write.mode("overwrite").parquet(f"{base}/mart/batch_id={batch_id}", compression=COMPRESSION)
            staged.unpersist()
        finally:
            scratch.cleanup()

    _run(flagged.writeStream.foreachBatch(load), f"{base}/checkpoint")
    return read_loaded(spark, f"{base}/mart", [c for c, _ in sm.SALES_MART_COLUMNS])


def read_loaded(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Rows loaded by a stream so far (empty with the right columns if none)."""
    try:
        return spark.read.parquet(folder).select(*columns)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            schema = ", ".join(f"`{c}` {t}" for c, t in sm.SALES_MART_COLUMNS if c in columns)
            return spark.createDataFrame([], schema)
        raise


def daily_branch_sales_stream(spark: SparkSession, apl_pattern: str, kftd_pattern: str,
                              output_dir: str | None = None,
                              table: str = "stream_daily_branch_sales") -> DataFrame:
    """Keep per-day, per-branch sales totals current as feed files arrive.

    A stateful streaming aggregation keyed by distributor, folded branch and
    date. No watermark: lines arriving months late still update their own
    day, and the key space (branches x days) does not grow with the rows.
    Each micro-batch writes the complete totals as its own version folder
    (replaced whole if the batch is replayed); the newest version is the
    result and is published as catalog table ``table``, also after a restart
    that finds no new files.
    """
    base = output_dir or state_folder(spark, "daily-branch-sales", apl_pattern, kftd_pattern)
    rows = []
    for pattern, feed in ((apl_pattern, APL_SALES), (kftd_pattern, KFTD_SALES)):
        mapped = sm.map_to_mart(sm.prepare_sales(read_feed_stream(spark, pattern, feed), feed), feed)
        rows.append(mapped)
    good = (rows[0].unionByName(rows[1]).withColumn("failed_column", sm.failed_text_column())
            .where(F.col("failed_column") == ""))
    totals = (good.groupBy("Distributor", fold(F.col("Branch")).alias("_key_branch"),
                           "Transaction_date")
              .agg(F.min("Branch").alias("branch"), F.count(F.lit(1)).alias("lines"),
                   F.sum("Sales_unit").alias("sales_units"), F.sum("Net_Sales").alias("net_sales")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = one_label_per_group(batch, {"branch": "_key_branch"}).select(F.col("Distributor").alias("distributor"), "branch",
                           F.col("Transaction_date").alias("day"), "lines", "sales_units",
                           "net_sales")
        write_batch_version(out, f"{base}/totals", batch_id)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), f"{base}/checkpoint")
    latest = latest_batch_version(spark, f"{base}/totals")
    if latest:
        point_table(spark, table, latest)
        return spark.table(table)
    return spark.createDataFrame([], "distributor string, branch string, day date, lines bigint, "
                                     "sales_units bigint, net_sales bigint")


def stock_positions_stream(spark: SparkSession, apl_pattern: str, kftd_pattern: str,
                           output_dir: str | None = None) -> DataFrame:
    """Apply stock snapshot rows to the position table as feed files arrive.

    Each micro-batch is merged into the stream's own state (latest snapshot
    wins per key, whatever the arrival order), kept as one version folder per
    batch; replaying a batch rewrites its version with the same rows. The
    live positions of the newest version are the result.
    """
    base = output_dir or state_folder(spark, "stock-positions", apl_pattern, kftd_pattern)
    apl = pos.snapshot_rows(read_feed_stream(spark, apl_pattern, APL_STOCK), APL_STOCK)
    kftd = pos.snapshot_rows(read_feed_stream(spark, kftd_pattern, KFTD_STOCK), KFTD_STOCK)

    def merge(batch: DataFrame, batch_id: int) -> None:
        pos.upsert_batch(batch, f"{base}/state", batch_id)

    _run(apl.unionByName(kftd).writeStream.foreachBatch(merge), f"{base}/checkpoint")
    current = pos.positions_from_state(spark, f"{base}/state")
    if current is not None:
        return current
    return spark.createDataFrame([], ", ".join(
        f"{c} {t}" for c, t in zip(pos.POSITION_COLUMNS, ["string"] * 4 + ["bigint", "bigint",
                                                                            "date", "date"])))


def late_arrival_stream(spark: SparkSession, apl_pattern: str, kftd_pattern: str,
                        threshold_days: int = 30, output_dir: str | None = None) -> DataFrame:
    """Report sales lines that arrive more than ``threshold_days`` older than
    the newest line that arrived before them in the same feed.

    Files arrive by modification time, then by path, and their lines in file
    order, so the report does not depend on which files share a micro-batch.
    The newest date seen per feed is kept in a small state folder (one row per
    feed and batch). The newest date before each line is a running maximum in
    two levels: over the lines of its range of ``RANGE_LINES`` lines, and over the
    ranges before that one, so no task needs to hold a whole file. Late lines are
    written per batch and replaced if the batch is replayed.
    """
    base = output_dir or state_folder(spark, "late-arrivals", apl_pattern, kftd_pattern)
    parts = []
    for pattern, feed in ((apl_pattern, APL_SALES), (kftd_pattern, KFTD_SALES)):
        s = read_feed_stream(spark, pattern, feed)
        parts.append(s.select(F.lit(feed.distributor).alias("distributor"),
                              F.col("_metadata.file_path").alias("file_path"),
                              F.col("_metadata.file_modification_time").alias("_landed"),
                              F.col("_metadata.row_index").alias("line_in_file"),
                              F.col(feed.date).alias("transaction_date"),
                              F.col(feed.time).alias("transaction_time"),
                              F.col("SALES_PERSON").alias("sales_person"),
                              F.col("ITEM_NAME").alias("item_name"),
                              F.col("CUSTOMER_NAME").alias("customer_name"),
                              F.col("BRANCH").alias("branch")))
    lines = parts[0].unionByName(parts[1])
    newest_path = f"{base}/newest"

    def report(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        try:
            earlier = (session.read.parquet(newest_path).where(F.col("seen_in_batch") < batch_id)
                       .groupBy("distributor").agg(F.max("newest").alias("_earlier")))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            earlier = session.createDataFrame([], "distributor string, _earlier date")
        one_range = ["distributor", "file_path", "_range"]
        ranged = batch.withColumn("_range", F.floor(F.col("line_in_file") / RANGE_LINES))
        before = (Window.partitionBy(*one_range).orderBy("line_in_file")
                  .rowsBetween(Window.unboundedPreceding, -1))
        # One row per range, with the newest date of the ranges that arrived before it.
        ranges_before = (Window.partitionBy("distributor").orderBy("_landed", "file_path", "_range")
                         .rowsBetween(Window.unboundedPreceding, -1))
        ranges = (ranged.groupBy(*one_range, "_landed").agg(F.max("transaction_date").alias("_newest"))
                  .withColumn("_ranges", F.max("_newest").over(ranges_before))
                  .select(*one_range, "_ranges"))
        seen = (ranged.drop("_landed").join(F.broadcast(earlier), "distributor", "left")
                .join(ranges, one_range)
                .withColumn("newest_seen", F.greatest(F.max("transaction_date").over(before),
                                                      F.col("_ranges"), F.col("_earlier")))
                .drop("_range"))
        late = (seen.withColumn("days_late", F.datediff("newest_seen", "transaction_date"))
                .where(F.col("days_late") > threshold_days).drop("_earlier", "_ranges"))
        late.write.mode("overwrite").parquet(f"{base}/late/batch_id={batch_id}")
        (batch.groupBy("distributor").agg(F.max("transaction_date").alias("newest"))
         .withColumn("seen_in_batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{newest_path}/batch={batch_id}"))

    _run(lines.writeStream.foreachBatch(report), f"{base}/checkpoint")
    try:
        return spark.read.parquet(f"{base}/late")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], "distributor string, file_path string, "
                                         "line_in_file bigint, transaction_date date, "
                                         "transaction_time string, sales_person string, "
                                         "item_name string, customer_name string, branch string, "
                                         "newest_seen date, days_late int, batch_id int")
