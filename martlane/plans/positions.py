"""Current stock positions per distributor, branch, sub-product and batch.

Stock snapshots are merged into a position table by key: for every key the
row with the greatest snapshot date wins (ties: greatest quantity, then
value), and keys whose winning row holds no stock are deleted. Applying
snapshots one by one in date order ends in exactly that state, and so does
merging them in any order or more than once, which is what makes the merge
safe to rerun and to drive from a stream.

The merge keeps a state table with every key's winning row, including keys
whose stock ran out (so a late, older snapshot cannot bring them back), and
publishes the live positions from it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.text import fold, strip_suffix
from martlane.sources.feeds import APL_STOCK, KFTD_STOCK, StockFeed
from martlane.sources.tables import (latest_batch_version, publish_table, table_exists,
                                     write_batch_version)

POSITION_COLUMNS = ["distributor", "branch", "sub_product", "batch", "qty", "value",
                    "exp_date", "date_updated"]
KEY_COLUMNS = ["_k_distributor", "_k_branch", "_k_sub_product", "_k_batch"]
STATE_TABLE = "stock_position_state"
POSITIONS_TABLE = "stock_positions"


def snapshot_rows(raw: DataFrame, feed: StockFeed) -> DataFrame:
    """A stock feed's rows as position rows with their folded key; rows
    without a snapshot date are ignored."""
    item = F.col(feed.item)
    sub = strip_suffix(item, feed.suffix_length) if feed.suffix_length else item
    rows = raw.where(F.col("Date_Updated").isNotNull()).select(
        F.lit(feed.distributor).alias("distributor"),
        F.col(feed.branch).alias("branch"), sub.alias("sub_product"),
        F.col(feed.batch).alias("batch"), F.col(feed.qty).alias("qty"),
        F.col(feed.value).alias("value"), F.col(feed.expiry).alias("exp_date"),
        F.col("Date_Updated").alias("date_updated"))
    return with_keys(rows)


def with_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "_k_distributor": F.col("distributor"),
        "_k_branch": fold(F.col("branch")),
        "_k_sub_product": fold(F.col("sub_product")),
        "_k_batch": fold(F.col("batch")),
    })


def both_feeds(apl_raw: DataFrame, kftd_raw: DataFrame) -> DataFrame:
    return snapshot_rows(apl_raw, APL_STOCK).unionByName(snapshot_rows(kftd_raw, KFTD_STOCK))


def merge_positions(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """New state: per key, the winning row among the stored and the new rows.

    One aggregation by key; ``max_by`` over the ordering (date, quantity,
    value, then the labels so the choice is deterministic) picks the winner.
    """
    combined = rows.select(*POSITION_COLUMNS, *KEY_COLUMNS)
    if state is not None:
        combined = state.select(*POSITION_COLUMNS, *KEY_COLUMNS).unionByName(combined)
    order = F.struct("date_updated", "qty", "value", "exp_date", "branch", "sub_product", "batch")
    winner = F.max_by(F.struct(*POSITION_COLUMNS), order)
    merged = combined.groupBy(*KEY_COLUMNS).agg(winner.alias("_w"))
    return merged.select("_w.*", *KEY_COLUMNS)


def live_positions(state: DataFrame) -> DataFrame:
    """Keys whose winning row holds stock (quantity above 0)."""
    return state.where(F.col("qty") > 0).select(*POSITION_COLUMNS)


def upsert(rows: DataFrame, target_dir: str | None = None, state_table: str = STATE_TABLE) -> DataFrame:
    """Merge position rows into the state kept in ``state_table`` and republish
    the positions."""
    spark: SparkSession = rows.sparkSession
    state = spark.table(state_table) if table_exists(spark, state_table) else None
    new_state = publish_table(merge_positions(state, rows), state_table, target_dir)
    return publish_table(live_positions(new_state), POSITIONS_TABLE, target_dir)


def upsert_batch(rows: DataFrame, state_dir: str, batch_id: int) -> None:
    """Merge one micro-batch into a state kept as batch versions in
    ``state_dir``: the newest version before this batch plus the new rows
    become this batch's version. Replaying a batch rewrites the same version."""
    spark: SparkSession = rows.sparkSession
    previous = latest_batch_version(spark, state_dir, before=batch_id)
    state = spark.read.parquet(previous) if previous else None
    write_batch_version(merge_positions(state, rows), state_dir, batch_id)


def positions_from_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Live positions of the newest state version in ``state_dir``, if any."""
    latest = latest_batch_version(spark, state_dir)
    return live_positions(spark.read.parquet(latest)) if latest else None


def upsert_stock_positions(apl_raw: DataFrame, kftd_raw: DataFrame, target_dir: str | None = None,
                           source: str = "") -> DataFrame:
    """Merge the snapshot rows of both stock feeds into the positions known from
    the same ``source``; every source keeps a state of its own."""
    state = f"{STATE_TABLE}_{hashlib.sha256(source.encode()).hexdigest()[:16]}" if source else STATE_TABLE
    return upsert(both_feeds(apl_raw, kftd_raw), target_dir, state)
