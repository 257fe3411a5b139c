"""Working space in the folder that all machines share, which the cluster names in spark.checkpoint.dir."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from arpent.errors import ArpentError
from arpent.frames import is_small
from arpent.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folders: dict[str, str] = {}
# The folder of each table written by `materialise`. `discard` can only delete these folders.
_materialised_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_working_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, create a temporary one in local mode, otherwise raise."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ArpentError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="arpent-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for output that persists after the application ends."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def temporary_folder(spark: SparkSession) -> str:
    """Return a unique path for intermediate data that is removed when the application ends."""
    root = shared_folder(spark)
    if root not in _temporary_folders:
        _temporary_folders[root] = files.make_temporary_folder(spark, root)
    return f"{_temporary_folders[root]}/{uuid4().hex}"


def materialise(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write rows to a temporary Parquet table on shared storage and read them back.

    This truncates the lineage, tolerates executor loss, allows column pruning downstream, and gives the planner
    accurate size statistics. The table is kept until the application ends, unless it is deleted earlier by
    `discard` or by an enclosing `materialise_with_cleanup` or `working_tables`.
    """
    spark = rows.sparkSession
    folder = temporary_folder(spark)
    rows.write.parquet(folder, partitionBy=partition_by or None)
    return _register_materialised(
        spark.read.schema(rows.schema).parquet(folder), folder
    )


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by `materialise`, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if folder := _materialised_folders.pop(table, None):
            files.remove_run_folder(table.sparkSession, folder)


@contextmanager
def working_tables() -> Iterator[None]:
    """Discard all tables materialised inside the block on exit, even if it raises."""
    created_tables = []
    token = _working_tables.set(created_tables)
    try:
        yield
    finally:
        _working_tables.reset(token)
        discard(*created_tables)


def materialise_with_cleanup(
    transform: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialise the result of `transform` and discard the intermediate tables it materialised."""
    with working_tables():
        df = transform(*args)
        with shuffles_released(df.sparkSession):
            result = materialise(df)
        folder = _materialised_folders.pop(result)
    return _register_materialised(result, folder)


def materialise_unless_small(rows: DataFrame) -> DataFrame:
    """Materialise rows to get a reliable size for join planning, unless they are already estimated to be small."""
    return rows if is_small(rows) else materialise(rows)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it finishes, instead of waiting for garbage collection.

    Use it around steps that `materialise` their results, after which the shuffle files are no longer needed.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _register_materialised(table: DataFrame, folder: str) -> DataFrame:
    _materialised_folders[table] = folder
    _working_tables.get([]).append(table)
    return table
