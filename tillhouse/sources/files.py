"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they work on any path that Spark can read.
"""

from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains Spark part files, ignoring subdirectories."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/part-*")
    return len(file_system.globStatus(pattern) or ()) > 0


def data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map the relative path of each file Spark would read under ``folder`` to its size in bytes."""
    file_system, root = _resolve_hadoop_path(spark, folder)

    def walk(parent, prefix: str) -> Iterator[tuple[str, int]]:
        for status in file_system.listStatus(parent):
            name = status.getPath().getName()
            if name.startswith(("_", ".")) and "=" not in name:
                continue
            if status.isDirectory():
                yield from walk(status.getPath(), f"{prefix}{name}/")
            else:
                yield prefix + name, status.getLen()

    return dict(walk(root, ""))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file atomically."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def make_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a new directory and return a callback that deletes it."""
    file_system, hadoop_path = _create_new_folder(spark, path)
    return lambda: file_system.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    file_system, hadoop_path = _create_new_folder(spark, path)
    file_system.deleteOnExit(hadoop_path)


def _create_new_folder(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"A temporary folder must be new, but {path} exists")
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path
