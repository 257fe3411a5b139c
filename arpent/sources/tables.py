"""Read input tables. A data folder holds `<name>.parquet` files or folders, or is the output of another job."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arpent.errors import InvalidOptionError, MissingInputError
from arpent.frames import require_columns
from arpent.model import TABLES, TABLES_BY_NAME
from arpent.session import run_concurrently
from arpent.sheets import Sheet
from arpent.sources import files
from arpent.sources.store import Store

# Tables stored under a different name in the data folder.
_STORED_NAMES = {"region": "admin_region"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{_STORED_NAMES.get(name, name)}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, table_path(data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, ddl: str | None = None
) -> DataFrame:
    """Read a Parquet table with the given DDL schema, or infer the schema if none is given."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    return (spark.read.schema(ddl) if ddl else spark.read).parquet(path)


def read_sheet(
    spark: SparkSession, data_dir: str, sheet: Sheet, *extra_cols: str
) -> DataFrame:
    """Read a source sheet, raising if `src_row`, a required sheet column or any of `extra_cols` is missing."""
    return require_columns(
        read_table(spark, data_dir, sheet.name),
        ["src_row", *sheet.cells, *extra_cols],
        sheet.name,
    )


def input_signature(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return a fingerprint that changes when an input file is added, removed or modified. Reads only file metadata."""
    for location in locations:
        if not files.any_match(spark, location):
            raise MissingInputError(f"Input not found: {location}")
    listing = spark.read.load(
        list(map(str, locations)), "binaryFile", recursiveFileLookup=True
    )
    count, digest = listing.selectExpr(
        "count(*)", "sum(xxhash64(path, length, modificationTime)::decimal(20))"
    ).first()
    return f"{count} files, digest {digest}"


class Warehouse(Mapping):
    """The seven typed tables of a data folder. Each is loaded lazily, and later lookups return the same snapshot.

    A job that updates only some tables records its input folder as `base`, from which the others are read.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, changes: Store | None = None
    ):
        """If `changes` is given, its tables override those in `data_dir`."""
        self.spark = spark
        self._stores = [changes] if changes else []
        self._stores.append(Store(spark, data_dir))
        while "base" in self._stores[-1].notes:
            self._stores.append(Store(spark, self._stores[-1].notes["base"]))
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            table = TABLES_BY_NAME[name]
            self._opened[name] = self._read(name, table.ddl).select(*table.columns)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES_BY_NAME)

    def __len__(self) -> int:
        return len(TABLES)

    def stored_columns(self) -> dict[str, list[str]]:
        """Return the column names in the stored schema of each existing table."""
        names = list(filter(self._exists, self))
        dfs = run_concurrently(
            self.spark, [partial(self._read, name) for name in names]
        )
        return {name: df.columns for name, df in zip(names, dfs)}

    def builds_on(self, folder: str) -> bool:
        """Return whether `folder` is a direct or transitive base of the data folder."""
        return any(store.notes.get("base") == folder for store in self._stores)

    def _exists(self, name: str) -> bool:
        in_store = any(name in store for store in self._stores)
        return in_store or has_table(self.spark, self._stores[-1].folder, name)

    def _read(self, name: str, ddl: str | None = None) -> DataFrame:
        for store in self._stores:
            if name in store:
                return store.read(name)
        return read_table(self.spark, self._stores[-1].folder, name, ddl)


def open_for_update(
    spark: SparkSession, data_dir: str, output_dir: str | None, job: str
) -> tuple[Warehouse, Store]:
    """Return the warehouse, including changes already committed to `output_dir`, and the store for the next update."""
    store = Store.for_job(spark, output_dir, job)
    warehouse = Warehouse(spark, data_dir, changes=store)
    source = files.qualify(spark, data_dir)
    if warehouse.builds_on(store.folder):
        raise InvalidOptionError(
            f"{source} builds on {store.folder}, which can't build on it in turn."
        )
    if source != store.folder:
        store.notes.setdefault("base", source)
    return warehouse, store
