"""File utilities for any Hadoop-compatible file system.

Output is written to a hidden staging folder and then renamed into place, so readers never see a partial
write. Like Spark's own streaming checkpoints, this requires a file system with atomic renames and a
single writer per location.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the size of a file in bytes, or None if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding hidden and marker files. A missing folder counts as empty."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative paths of all non-hidden files that Spark lists under ``folder``, including empty files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    root = fs.makeQualified(hadoop_path).toUri().getPath()
    file_uris = spark.read.text(folder, recursiveFileLookup=True).inputFiles()
    return [unquote(urlsplit(uri).path).removeprefix(f"{root}/") for uri in file_uris]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class StagingFolder:
    """A hidden staging folder for a single write. Write to ``path``, then call ``publish`` or ``replace_file``.

    This is the only code in the library that deletes files, and it can only delete output that it staged.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        self._published_at: str | None = None
        self.path = f"{self._folder}/output"

    def __enter__(self) -> StagingFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the staging folder and any unpublished output."""
        fs, folder = _get_fs_and_path(self._spark, self._folder)
        fs.delete(folder, True)

    def publish(self, target: str, part: str = "") -> None:
        """Move the staged output, or its subfolder ``part``, to ``target``, which must not already exist."""
        fs, destination = _get_fs_and_path(self._spark, target)
        _, source = _get_fs_and_path(self._spark, f"{self.path}/{part}")
        if fs.exists(destination):
            raise FileExistsError(
                f"{target} already exists; is another job writing there?"
            )
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not move finished output to {target}")
        if not part:
            self._published_at = target

    def replace_file(self, target: str, part: str = "") -> None:
        """Atomically replace the file ``target`` with the single data file staged in ``part``."""
        (file_name,) = list_visible_names(self._spark, f"{self.path}/{part}")
        fs, destination = _get_fs_and_path(self._spark, target)
        _, source = _get_fs_and_path(self._spark, f"{self.path}/{part}/{file_name}")
        fs.mkdirs(destination.getParent())
        rename_option = _hadoop_class(self._spark, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context = _hadoop_class(self._spark, "FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        file_context.rename(source, destination, options)

    def withdraw(self, part: str = "") -> None:
        """Delete this instance's published output, or its subfolder ``part``. Requires a prior full publish."""
        if self._published_at is None:
            raise ValueError("nothing was published")
        fs, hadoop_path = _get_fs_and_path(self._spark, f"{self._published_at}/{part}")
        fs.delete(hadoop_path, True)
