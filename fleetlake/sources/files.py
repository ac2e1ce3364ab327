"""Folder listing and batch-keyed writes on the cluster file system.

Incremental jobs keep their state as versioned Parquet tables (``<folder>/v=<batch>``) and write
their output into partitions named by batch. Writing a batch again replaces exactly the
partitions and the version that batch wrote before, so a batch that is replayed after a failure
leaves no copies behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str] | None:
    """Entry names in ``folder``, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return [st.getPath().getName() for st in fs.listStatus(path)]


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files under ``folder``, relative to it; none when it does not exist."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    start = fs.getFileStatus(root).getPath().toUri().getPath().rstrip("/") + "/"
    found, paths = fs.listFiles(root, True), []
    while found.hasNext():
        paths.append(found.next().getPath().toUri().getPath().removeprefix(start))
    return paths


def remove_written(spark: SparkSession, folder: str) -> None:
    """Removes a folder that the caller has written itself in this run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def content_key(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of the files at ``path``: another key means other content."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(root) if fs.exists(root) else []
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found))


def _candidate_versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name[2:]) for name in list_names(spark, folder) or [] if name.startswith("v=") and name[2:].isdigit()
    )


def _finished(spark: SparkSession, folder: str, version: int) -> bool:
    return "_SUCCESS" in (list_names(spark, version_path(folder, version)) or [])


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Versions written under ``folder`` as ``v=<n>`` sub-folders with a finished write."""
    return [v for v in _candidate_versions(spark, folder) if _finished(spark, folder, v)]


def latest_version(spark: SparkSession, folder: str, below: int | None = None) -> int | None:
    """Highest finished version under ``folder`` (lower than ``below`` when given).

    One listing of ``folder``, then candidates are checked from the newest down, so the cost
    does not grow with the number of versions kept.
    """
    for v in reversed(_candidate_versions(spark, folder)):
        if (below is None or v < below) and _finished(spark, folder, v):
            return v
    return None


def version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/v={version}"


def write_version(df: DataFrame, folder: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(folder, version))


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append ``df`` to a partitioned table, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
