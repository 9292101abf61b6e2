"""Scratch folders and small file-system helpers.

Jobs that write intermediate tables, stream checkpoints or sinks put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so
nothing written by one run is ever overwritten or removed by another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from tallystream.streaming.runner import session_setting


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's scratch data.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
    new folder of its own; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tallystream-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path, not yet created, that no other run uses."""
    return f"{shared_root(spark)}/tallystream/{label}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its own kind of object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    fs, hpath = file_system(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file."""
    fs, hpath = file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_scratch(df, spark: SparkSession, label: str) -> str:
    """Write ``df`` to a new folder. Its shuffle files go as soon as the table is written, as nothing reads them again."""
    path = new_folder(spark, label)
    with session_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return path


def checkpoint_table(df, spark: SparkSession, label: str):
    """Write ``df`` to a new scratch folder and read it back, cutting its lineage.

    Unlike an in-memory cache, the written table survives the loss of executors.
    """
    return spark.read.parquet(_write_scratch(df, spark, label))


def temporary_table(df, spark: SparkSession, label: str):
    """``checkpoint_table`` for a large table that is needed only for a while: (table, remove).

    ``remove()`` deletes the folder written here. Call it once nothing reads the table any more, also
    not to recompute a lost part.
    """
    path = _write_scratch(df, spark, label)
    fs, folder = file_system(spark, path)
    return spark.read.parquet(path), lambda: fs.delete(folder, True)


def publish_once(spark: SparkSession, write, target: str) -> bool:
    """Write the folder ``target`` once, without ever deleting anything.

    ``write(path)`` writes the content to ``path``. The content always goes to a hidden
    attempt folder next to ``target`` (under ``_attempts/``, which readers skip), so the
    micro-batch that produced it is processed in full either way. It is renamed into place
    only when ``target`` is not yet complete: a batch replayed after a restart produces the
    same rows and leaves the published folder as it was. Readers never see a half-written
    folder. Returns True when this call published the folder.
    """
    parent, name = target.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex}"
    write(attempt)
    if exists(spark, f"{target}/_SUCCESS"):
        return False
    fs, source = file_system(spark, attempt)
    dest = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dest):
        raise RuntimeError(f"{target} exists but is incomplete; it was not written by a finished batch")
    fs.mkdirs(dest.getParent())
    if not fs.rename(source, dest):
        raise RuntimeError(f"could not publish {target}")
    return True
