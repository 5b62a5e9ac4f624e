"""Intermediate tables in the cluster's shared checkpoint folder.

A staged table cuts the lineage: later steps read stored values, and a lost
executor costs a re-read instead of a recomputation. Operators return lazy
DataFrames that may read staged tables, so the folders stay until the Python
process ends, unless released before; only folders made here are touched.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_made: list[tuple] = []


def shared_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or the warehouse folder where it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_folder(spark: SparkSession, what: str) -> str:
    path = f"{shared_root(spark)}/martlane-{what}-{uuid.uuid4().hex}"
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not _made:
        atexit.register(_remove_made)
    _made.append((files, location))
    return path


def staged(df: DataFrame, what: str) -> DataFrame:
    """``df`` written once as Parquet and read back."""
    path = new_folder(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_alone(make: Callable[[], DataFrame], what: str) -> DataFrame:
    """What ``make`` returns, as :func:`staged`. Tables that were staged to make it
    are removed."""
    before = len(_made)
    result = staged(make(), what)
    release(_made[before:-1])
    return result


def made_since(count: int) -> list[tuple]:
    """The folders made after the first ``count``, see :func:`release`."""
    return _made[count:]


def made_count() -> int:
    return len(_made)


def release(folders: list[tuple]) -> None:
    """Remove folders made here whose tables nobody will read again."""
    for folder in list(folders):
        _made.remove(folder)
        files, location = folder
        files.delete(location, True)


def staged_in_place(df: DataFrame, key: str, what: str) -> DataFrame:
    """As :func:`staged`, bucketed by ``key``: rows that share a key were in one
    task and stay together, so later groupings by it need no shuffle."""
    spark = df.sparkSession
    name = f"martlane_{what}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", new_folder(spark, what)).saveAsTable(name)
    stored = spark.table(name)
    stored.schema  # resolved here; the catalog entry is no longer needed
    spark.sql(f"DROP TABLE {name}")
    return stored


def _remove_made() -> None:
    while _made:
        files, location = _made.pop()
        try:
            files.delete(location, True)
        except Exception:  # the JVM may be gone already; the folder is scratch
            return
