"""Files and folders on the cluster's file system: staged results, their removal and their publication."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created (never a target or an input)."""
    hadoop_path, fs = _fs(spark, path)
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    hadoop_path, fs = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if it does not exist."""
    hadoop_path, fs = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def publish_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a small new file whole: it appears at ``path`` by one rename. Fails if ``path`` exists."""
    final, fs = _fs(spark, path)
    folder, name = path.rsplit("/", 1)
    draft, _ = _fs(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        fs.delete(draft, False)
        raise FileExistsError(f"{path} has been published by another run, or cannot be written")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def sibling_path(target: str, purpose: str) -> str:
    """A fresh folder next to ``target`` (same file system, so a rename can move it into place)."""
    return f"{target.rstrip('/')}.{purpose}-{uuid.uuid4().hex[:12]}"


def swap_into_place(spark: SparkSession, staged_path: str, target: str) -> None:
    """Rename a fully written folder to ``target``, moving any current ``target`` aside first.

    Both steps are metadata renames. Readers see either the old or the new
    snapshot, or briefly no snapshot, never a partial one.
    """
    new, fs = _fs(spark, staged_path)
    old, _ = _fs(spark, target)
    retired = None
    if fs.exists(old):
        retired, _ = _fs(spark, sibling_path(target, "retired"))
        if not fs.rename(old, retired):
            raise OSError(f"could not move the current snapshot at {target} aside")
    if not fs.rename(new, old):
        if retired is not None:
            fs.rename(retired, old)
        raise OSError(f"could not move the staged snapshot into {target}")
