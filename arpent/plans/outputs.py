"""Jobs that inspect the output directory of another job."""

from pyspark.sql import DataFrame, SparkSession

from arpent.errors import MissingInputError
from arpent.frames import create_small_df
from arpent.registry import job
from arpent.sources.store import Store


@job
def list_outputs(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """List a job's outputs and their paths for use by external tools. Defaults to the latest version."""
    store = Store(spark, data_dir, version)
    if not store.version:
        raise MissingInputError(f"No job has committed to {store.folder}")
    entries = [
        (store.version, name, path)
        for name in store.names()
        for path in store.paths(name) or [None]
    ]
    return create_small_df(spark, entries, "version int, name string, folder string")


@job
def show_output(
    spark: SparkSession, data_dir: str, name: str, version: int | None = None
) -> DataFrame:
    """Read one table from an output directory. Defaults to the latest version."""
    return Store(spark, data_dir, version).read(name)
