"""File operations not provided by Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, which may be a glob."""
    fs, hadoop_path = _locate(spark, path)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily and recursively list the data files that Spark would read at ``path``."""
    fs, hadoop_path = _locate(spark, path)

    def walk(status) -> Iterator[str]:
        if status.isFile():
            yield status.getPath().toString()
            return
        children = fs.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not child.getPath().getName().startswith(("_", ".")):
                yield from walk(child)

    return (
        file for status in fs.globStatus(hadoop_path) or () for file in walk(status)
    )


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _locate(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(count))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, creating parent folders as needed. Fails if ``target`` exists."""
    (fs, source_path), (_, target_path) = _locate(spark, source), _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders. Fails if the file exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, False).close()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder or a glob."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/claimrisk-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the context exits."""
    path = create_scratch_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _locate(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
