"""Helpers for reading file streams and writing each micro-batch to an output directory exactly once."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from arpent.errors import MissingInputError
from arpent.frames import create_small_df
from arpent.sources import tables
from arpent.sources.store import Store

# RocksDB keeps state on disk, which allows it to exceed executor memory.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Read a table as a Parquet file stream with an explicit DDL schema."""
    if not tables.has_table(spark, data_dir, table):
        raise MissingInputError(
            f"Input not found: {tables.table_path(data_dir, table)}"
        )
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so that the path can be either a single file or a directory.
    parent_dir, _, basename = tables.table_path(data_dir, table).rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{basename}}}")


def apply_batches(
    stream_df: DataFrame, store: Store, process_batch: Callable[[DataFrame], object]
) -> None:
    """Run `process_batch` on each available micro-batch, committing its writes to `store` with the batch ID.

    Spark may replay the last batch after a restart; the stored ID shows whether it was already committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("batch", -1):
            process_batch(batch_df)
            store.commit(batch=batch_id)
        else:
            # A replayed batch must still be computed for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()

    _run_until_caught_up(
        stream_df.writeStream.outputMode("update").foreachBatch(commit_batch), store
    )
    if not store.version:
        process_batch(create_small_df(store.spark, [], stream_df.schema.toDDL()))
        store.commit()


def append_batches(
    stream_df: DataFrame,
    store: Store,
    table_names: Collection[str],
    append_batch: Callable[[DataFrame], object],
) -> None:
    """Run `apply_batches` for append-only tables, compacting them after each batch to limit small files."""

    def append_and_compact(batch_df: DataFrame) -> None:
        append_batch(batch_df)
        for table in table_names:
            store.compact(table)

    apply_batches(stream_df, store, append_and_compact)


def upsert_changes(
    aggregated_df: DataFrame, store: Store, table: str, keys: Sequence[str]
) -> DataFrame:
    """Sync a stored table with a streaming aggregation by upserting only the rows changed in each batch."""
    apply_batches(
        aggregated_df, store, lambda changes_df: store.upsert(table, changes_df, keys)
    )
    return store.read(table)


def _run_until_caught_up(writer: DataStreamWriter, store: Store) -> None:
    query = (
        writer.option("checkpointLocation", f"{store.folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, without overriding existing settings."""
    unset_keys = [
        key for key in _LARGE_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _LARGE_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
