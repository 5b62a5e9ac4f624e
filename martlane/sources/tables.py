"""Reading, publishing and dropping tables.

Published tables are written whole into a fresh version folder and only then
made visible by pointing the catalog table at that folder, so a reader never
sees a half-written table and a stopped run leaves the previous version in
place. Scratch data (staged intermediate results) goes under the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Codec of stored tables. Marts take about a third less space than with Spark's default.
COMPRESSION = "zstd"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged data."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that stage data")
    return root.rstrip("/")


class Scratch:
    """Staging folders under the checkpoint root, made and removed by one run.

    :meth:`cleanup` deletes only folders this object created.
    """

    def __init__(self, spark: SparkSession, tag: str = "stage"):
        self.spark = spark
        self.base = f"{checkpoint_root(spark)}/martlane-{tag}-{uuid.uuid4().hex}"
        self._made: list[str] = []

    def new_path(self, what: str) -> str:
        path = f"{self.base}/{what}-{len(self._made)}"
        self._made.append(path)
        return path

    def cleanup(self) -> None:
        for path in self._made:
            fs, p = _hadoop_path(self.spark, path)
            if fs.exists(p):
                fs.delete(p, True)
        fs, p = _hadoop_path(self.spark, self.base)
        if fs.exists(p) and len(fs.listStatus(p)) == 0:
            fs.delete(p, True)
        self._made.clear()


def stage(df: DataFrame, scratch: Scratch, what: str) -> DataFrame:
    """Write ``df`` to a staging folder and read it back, cutting the lineage.

    Later stages read stable stored values, and a lost executor only costs
    the re-read of staged files, not a recomputation from the raw feeds.
    """
    path = scratch.new_path(what)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def default_target(spark: SparkSession) -> str:
    """Where published tables go unless the caller names a folder: a folder
    inside the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/martlane"


def version_path(target_dir: str, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{target_dir.rstrip('/')}/{_check_name(name)}/v{stamp}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, name: str) -> bool:
    return bool(spark.catalog.tableExists(_check_name(name)))


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table ``name`` read the Parquet folder ``path``.

    Only metadata changes here; the data were written completely before.
    """
    _check_name(name)
    quoted = path.replace("'", "\\'")
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{quoted}'")


def publish_table(df: DataFrame, name: str, target_dir: str | None = None,
                  check=None, extras: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and switch readers to it.

    ``extras`` maps a suffix to a companion DataFrame (such as a load log)
    written beside the version folder, so it switches together with the data.
    ``check``, if given, runs on the written version before the switch and
    may raise to stop publication. The previous version stays readable until
    the switch, so a failure at any point leaves either the old or the new
    table, never a partial one. Returns the published table.
    """
    spark = df.sparkSession
    target = target_dir or default_target(spark)
    path = version_path(target, name)
    df.write.parquet(path, compression=COMPRESSION)
    for suffix, extra in (extras or {}).items():
        extra.write.parquet(path + suffix, compression=COMPRESSION)
    if check is not None:
        check(spark.read.parquet(path))
    point_table(spark, name, path)
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table currently reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_check_name(name)}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"table {name} has no location")


def drop_table_if_exists(spark: SparkSession, name: str) -> bool:
    """Drop a derived table if it exists; returns whether it existed."""
    existed = table_exists(spark, name)
    if existed:
        spark.sql(f"DROP TABLE IF EXISTS {_check_name(name)}")
    return existed


def write_batch_version(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write ``df`` whole as the version of ``folder`` for one micro-batch.

    A replayed batch replaces its own version folder; earlier versions stay
    untouched, so the state before the batch is always still readable.
    """
    path = f"{folder.rstrip('/')}/batch={int(batch_id):020d}"
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return path


def latest_batch_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest completely written batch version under ``folder`` (only
    those below batch ``before`` if given); None when there is none."""
    fs, p = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        number = int(name[len("batch="):])
        if before is not None and number >= before:
            continue
        done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if done and (best is None or number > best[0]):
            best = (number, status.getPath().toString())
    return None if best is None else best[1]
