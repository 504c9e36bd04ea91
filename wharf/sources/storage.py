"""Partition folders of tables written with ``partitionBy``, through the Hadoop file system API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from wharf.sources.workspace import made_here


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def file_marks(spark: SparkSession, *paths: str) -> str:
    """Name, size and modification time of every file under the paths: changes whenever a file does."""
    out = []
    for path in paths:
        fs, root = _fs(spark, path)
        files = fs.listFiles(root, True)
        while files.hasNext():
            f = files.next()
            out.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return "\n".join(sorted(out))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under a folder."""
    fs, root = _fs(spark, path)
    return fs.getContentSummary(root).getLength()


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    fs, root = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)


def partition_values(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """Values of one partition column, read from folder names (no data is scanned)."""
    fs, root = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    prefix = column + "="
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def drop_partitions(spark: SparkSession, table_path: str, column: str, values: list[str]) -> int:
    """Remove partition folders of a table this run created; returns how many were removed.

    Tables that came from elsewhere are never touched: rewrite them to a new
    path instead.
    """
    if not made_here(table_path):
        raise PermissionError(f"{table_path} was not created by this run; write the new state to a new path")
    fs, root = _fs(spark, table_path)
    n = 0
    for v in values:
        p = spark._jvm.org.apache.hadoop.fs.Path(root, f"{column}={v}")
        if fs.exists(p) and fs.delete(p, True):
            n += 1
    return n


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see either all of it or none."""
    fs, target = _fs(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    how = spark._sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    how[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(draft, target, how)


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small file."""
    fs, file = _fs(spark, path)
    stream = fs.open(file)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder, hidden ones left out; none if it doesn't exist."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isFile()]
    return [n for n in names if not n.startswith(".")]
