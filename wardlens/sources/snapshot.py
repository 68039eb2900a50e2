"""Stored snapshots of derived tables.

A snapshot is written once as Parquet under a folder named after a
fingerprint of its inputs (paths, sizes and modification times of the input
files) and the recipe that made it. Later reads with unchanged inputs reuse
it; changed inputs give a new fingerprint and so a new snapshot. A snapshot
counts only once its write has committed (the _SUCCESS marker), so a stopped
build is never read.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.plans.workspace import path_exists, table_complete, work_path


def input_fingerprint(spark: SparkSession, paths) -> str:
    """A hash of the listing (path, length, modification time) of the input
    files, computed on the cluster without reading file contents."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    listing = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).cast("string").alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}".replace("-", "m")


def progress_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder for progress on the files under source, which stays the same while files are only added.

    A changed or removed file starts a fresh folder, since what was made of
    its earlier contents no longer holds. The files seen are noted beside it.
    """
    home = work_path(spark, name, hashlib.sha256(source.encode()).hexdigest()[:16])
    file = ["path", "length", "modificationTime"]
    listing = spark.read.format("binaryFile").load(source).select(*file)
    current, seen_path = None, f"{home}/seen"
    latest = -1
    if path_exists(spark, seen_path):
        seen = spark.read.schema("path string, length long, modificationTime timestamp, turn int").parquet(seen_path)
        latest = seen.agg(F.coalesce(F.max("turn"), F.lit(-1))).first()[0]
        seen = seen.where(F.col("turn") == latest)
        if latest >= 0 and seen.join(listing, file, "left_anti").isEmpty():
            current = latest
            listing = listing.join(seen, file, "left_anti")
    if current is None:
        current = latest + 1
    if not listing.isEmpty():
        listing.withColumn("turn", F.lit(current)).write.mode("append").parquet(seen_path)
    return f"{home}/{current}"


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write df to path unless a committed copy is there; read the copy."""
    spark = df.sparkSession
    if not table_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cached_table(spark: SparkSession, name: str, inputs, build) -> DataFrame:
    """The stored result of build() for the current contents of inputs.

    `build` is called (lazily planned, then written) only when no committed
    snapshot of `name` exists for the inputs' fingerprint.
    """
    path = work_path(spark, "snapshots", name, input_fingerprint(spark, inputs))
    if table_complete(spark, path):
        return spark.read.parquet(path)
    return snapshot(build(), path)
