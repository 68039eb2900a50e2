"""Where jobs keep the tables they write.

Jobs write snapshots, side outputs and stream state under the session's
checkpoint folder (`spark.checkpoint.dir`), which on a cluster must name
shared storage. In a local session without one, a fresh temporary folder is
used.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="wardlens-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the workspace root."""
    return "/".join([workspace_root(spark), "wardlens", *parts])


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the workspace and read again: their lineage is cut and their size is known."""
    path = work_path(df.sparkSession, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet write to path finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
