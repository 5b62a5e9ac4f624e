"""Python workers for the operators that run Python inside tasks."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

# Rows that Spark sends a worker at a time. With Spark's default, whole texts make
# very large batches on both sides.
BATCH_SETTING, DEFAULT_ROWS, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 10000, 1000
# Idle workers return freed memory to the system instead of keeping it.
ALLOCATION = {"MALLOC_ARENA_MAX": "2", "MALLOC_MMAP_THRESHOLD_": "131072", "MALLOC_TRIM_THRESHOLD_": "131072",
              "ARROW_DEFAULT_MEMORY_POOL": "system"}


def find_package(spark: SparkSession) -> None:
    """Let workers on this machine import the package from where it lies.

    On a cluster, ship it as usual, with ``--py-files`` or in the workers'
    environment. Operators that run Python in tasks call this first. It also bounds
    the workers' memory, unless the session has settings of its own.
    """
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(":")
    if root not in paths:
        environment["PYTHONPATH"] = ":".join(filter(None, [root, *paths]))
    for name, value in ALLOCATION.items():
        environment.setdefault(name, value)
    if int(spark.conf.get(BATCH_SETTING)) == DEFAULT_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
