"""File utilities for any file system accessible through the session's Hadoop configuration."""

from contextlib import closing
from functools import lru_cache
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return bool(file_system.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, path = _resolve(spark, folder)
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def qualify(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def parquet_rows(spark: SparkSession, uri: str) -> int:
    """Return the row count from a Parquet file's footer, or 0 for any other file format."""
    file_system, path = _resolve(spark, unquote(uri))
    return _footer_rows(
        spark, unquote(uri), file_system.getFileStatus(path).getModificationTime()
    )


def create_text(spark: SparkSession, location: str, text: str) -> bool:
    """Create a text file atomically. Return False if it already exists."""
    file_system, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return not file_system.exists(path) and file_system.rename(temp_path, path)


def flatten_partitions(spark: SparkSession, folder: str) -> None:
    """Flatten a partitioned folder that this run has just written, numbering its part files in partition order."""
    file_system, pattern = _resolve(spark, f"{folder}/*=*/part-*")
    parts = [status.getPath() for status in file_system.globStatus(pattern)]
    for index, part in enumerate(parts):
        if not file_system.rename(
            part, _resolve(spark, f"{folder}/part-{index:08d}{part.getName()[4:]}")[1]
        ):
            raise OSError(f"{part.toString()} could not be renamed.")
        if not file_system.listStatus(part.getParent()):
            file_system.delete(part.getParent(), False)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a new folder under `parent` that is removed when the application ends."""
    location = f"{parent}/scratch-{uuid4().hex}"
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def remove_run_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a randomly named folder created by this run."""
    file_system, path = _resolve(spark, location)
    file_system.delete(path, True)


@lru_cache(maxsize=4096)
def _footer_rows(spark: SparkSession, location: str, modified: int) -> int:
    """Read the footer's row count. `modified` is part of the cache key, so a changed file is read again."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        if stream.readNBytes(4) != b"PAR1":
            return 0
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(file_system.getConf(), path)) as reader:
        return reader.getRecordCount()


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
