"""Directory listing and small-file I/O for Hadoop-compatible file systems."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted entry names in `folder` that match a glob, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(entry.getPath().getName() for entry in entries)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the file or directory tree at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def folder_prefix(spark: SparkSession, path: str) -> str:
    """Return the absolute path of a directory, or of a file's parent, with a trailing slash and no scheme or host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    qualified = fs.makeQualified(hadoop_path)
    return (
        qualified.getParent() if is_file(spark, path) else qualified
    ).toUri().getPath().rstrip("/") + "/"


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Recursively collect file sizes at `path`, including hidden files, keyed by relative path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    sizes = {}
    pending = [("", hadoop_path)] if fs.exists(hadoop_path) else []
    while pending:
        prefix, hadoop_path = pending.pop()
        entries = fs.listStatus(hadoop_path)
        for entry in map(entries.__getitem__, range(len(entries))):
            relative_path = prefix + entry.getPath().getName()
            if entry.isDirectory():
                pending.append((f"{relative_path}/", entry.getPath()))
            else:
                sizes[relative_path] = entry.getLen()
    return sizes


def read_bytes(spark: SparkSession, path: str, max_bytes: int | None = None) -> bytes:
    """Read a small file in full, or the first `max_bytes` bytes of a file of any size."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if max_bytes is None else stream.readNBytes(max_bytes)
        )


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if `path` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def commit_file(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename the fully written `temp_path` to `path` on the same file system, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(
        fs.makeQualified(hadoop.Path(temp_path)), fs.makeQualified(hadoop_path), options
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse the JSON file at `path`."""
    return json.loads(read_bytes(spark, path))


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a JSON file, failing if `path` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    create_file(spark, temp_path.toString(), json.dumps(document, indent=1).encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
