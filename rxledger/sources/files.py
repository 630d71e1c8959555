"""Hadoop file system helpers for listings and small JSON documents (manifests, summaries, run logs)."""

import hashlib
import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from rxledger.runtime import new_id


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass the local file system's sidecar checksums, which would reject a manually edited file.
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so equivalent paths compare equal."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_visible_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths in ``folder``, if it exists, skipping names Spark treats as hidden ('_' or '.' prefix)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        if not status.getPath().getName().startswith(("_", ".")):
            yield status.getPath().toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. This is a no-op if ``target`` exists, so retries are idempotent."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
            raise OSError(f"{source} could not be moved to {target}.")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of a file or folder's qualified path, size and modification time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return hashlib.sha256(
        f"{qualify_path(spark, path)} {size} {mtime}".encode()
    ).hexdigest()[:16]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Read a small file, or return None if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document, overwriting any existing one."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode() + b"\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, or return None if it is missing or malformed (e.g. after an interrupted write)."""
    try:
        return json.loads(read_bytes(spark, path) or b"null")
    except json.JSONDecodeError:
        return None


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named staging folder and delete it if the block succeeds.

    The folder is kept on failure because a later run may need the staged data.
    """
    path = f"{parent}/{new_id()}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
