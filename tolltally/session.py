"""Spark session settings and the shared work folder.

Jobs write their tables under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage visible to every executor. Only a
local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tolltally",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    When neither is set and the master is local, a private folder is made
    and registered; on a cluster an unset folder is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return str(sc.getCheckpointDir() or root)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="tolltally-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return str(sc.getCheckpointDir() or root)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    base = checkpoint_root(spark)
    path = f"{base.rstrip('/')}/tolltally/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


#: Folders with names of their own that this process has made.
_made: set[str] = set()


def note_made(path: str) -> str:
    """Remember a folder that this process is about to make, so that it may remove it."""
    _made.add(path)
    return path


def remove_made(spark: SparkSession, path: str, inside: str = "") -> bool:
    """Delete a folder that this process made, or the folder ``inside`` it; others stay."""
    if path not in _made:
        return False
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{inside}" if inside else path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def stage(df, name: str = "stage"):
    """Write ``df`` once to a fresh Parquet folder under the checkpoint folder
    and return it read back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once (a reliable checkpoint computes it a second time to write it), and
    later reads prune columns and push filters into the staged files.
    """
    spark = df.sparkSession
    path = new_workspace(spark, f"stage-{name}")
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged(df):
    """``df.transform(staged)``: :func:`stage` with a generic name."""
    return stage(df)
