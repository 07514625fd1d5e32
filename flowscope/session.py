"""Session helpers: table access and the shared working folder.

Jobs that write (enriched tables, case boards, models, alert history) put their
output under a folder the caller names. When none is named they use the shared
folder the cluster configures in ``spark.checkpoint.dir``; only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowscope-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder for one job's output under the shared working area.

    ``unique`` gives every call its own folder, so independent runs never see
    each other's tables.
    """
    base = spark.conf.get("flowscope.work.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "-work"
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if unique else name
    return base.rstrip("/") + "/" + leaf


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing the frame to the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster's file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one new file; fails if it exists."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath, False)
    out.write(bytearray(text.encode()))
    out.close()


def modified(spark: SparkSession, path: str) -> int:
    """When a file was last written, in milliseconds."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).getModificationTime()


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of a folder (none when it does not exist), sorted by name."""
    if not path_exists(spark, path):
        return []
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())
