"""Test data builders and result comparison helpers. All people and places are fictional."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from arpent import frames
from arpent.model import AREA, DATE, INTEGER, PRICE, TABLES, TABLES_BY_NAME, TEXT
from arpent.operators import joins
from arpent.sheets import CENSUS, DIRECTORY, SALES
from arpent.sources.store import Store
from arpent.sources.tables import table_path

BUYER = "ZORBALIX Quentelle"

_ARROW_TYPES = {
    TEXT: (pa.string(), str),
    INTEGER: (pa.int64(), int),
    DATE: (pa.date32(), lambda value: date.fromisoformat(str(value))),
    AREA: (pa.decimal128(10, 2), lambda value: Decimal(str(value))),
    PRICE: (pa.decimal128(14, 2), lambda value: Decimal(str(value))),
    "timestamp": (pa.timestamp("us"), datetime.fromisoformat),
    "binary": (pa.binary(), bytes),
}


def write_parquet(
    path: str | Path, schema: Mapping[str, str], records: Iterable[Mapping | Sequence]
) -> None:
    """Write dict or tuple records to a Parquet file, filling missing fields with nulls."""
    records = [
        record if isinstance(record, Mapping) else dict(zip(schema, record))
        for record in records
    ]
    columns = {}
    for name, data_type in schema.items():
        arrow_type, convert = _ARROW_TYPES[data_type]
        values = (record.get(name) for record in records)
        columns[name] = pa.array(
            [None if value is None else convert(value) for value in values], arrow_type
        )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def column_types(table: str) -> dict[str, str]:
    return {field.name: field.type for field in TABLES_BY_NAME[table].fields}


def home(id_bien, id_commune="75101", kind=2, rooms=2, area=50, **more) -> dict:
    """Build a row for the `bien` (property) table."""
    attributes = {
        "code_type_local": kind,
        "nombre_pieces_principales": rooms,
        "surface_reelle_bati": area,
    }
    return {"id_bien": id_bien, "id_commune": id_commune, **attributes, **more}


def sale(id_vente, id_bien, sale_date="2020-03-01", price=100_000, **more) -> dict:
    """Build a row for the `vente` (sale) table."""
    attributes = {
        "date_mutation": sale_date,
        "nature_mutation": "Vente",
        "valeur_fonciere": price,
    }
    return {"id_vente": id_vente, "id_bien": id_bien, **attributes, **more}


VALID_WAREHOUSE = {
    "region": [("11", "Capitale"), ("93", "Côte")],
    "departement": [("75", "Centre", "11"), ("06", "Rivage", "93")],
    "commune": [
        ("75101", "75", "101", "Haut-Pré"),
        ("06088", "06", "088", "Baie"),
        ("06029", "06", "029", "Anse"),
    ],
    "population_commune": [
        ("75101", 16_000, 0, 16_000),
        ("06088", 10_000, 0, 10_000),
        ("06029", 75_000, 0, 75_000),
    ],
    "type_local": [(1, "Maison"), (2, "Appartement")],
    "bien": [home(1), home(2, "06088", kind=1)],
    "vente": [sale(1, 1, "2020-01-02"), sale(2, 2, "2020-06-30")],
}


def write_warehouse(data_dir: str, **overrides: Iterable) -> str:
    """Write a small valid warehouse, with optional per-table overrides."""
    for table in TABLES:
        records = overrides.get(table.name, VALID_WAREHOUSE[table.name])
        write_parquet(
            table_path(data_dir, table.name), column_types(table.name), records
        )
    return data_dir


RAW_SALE_TYPES = {
    "src_row": INTEGER,
    "src_file": TEXT,
    "received_at": "timestamp",
    **dict.fromkeys([*SALES.cells, "nom_commune", "nom_acquereur"], TEXT),
}


def blank_row(src_row: int, received_at: str = "2020-03-05 10:00") -> dict:
    return {"src_row": src_row, "src_file": "sales.xlsx", "received_at": received_at}


def raw_sale(src_row: int, **overrides: str | None) -> dict:
    """Build a sales sheet row for a known municipality, with optional per-column overrides."""
    defaults = {
        "no_disposition": "1",
        "date_mutation": "2020-03-01 00:00:00",
        "nature_mutation": "Vente",
        "valeur_fonciere": "100 000,50",
        "voie": "DES LILAS",
        "code_postal": "6000.0",
        "code_departement": "6",
        "code_commune": "88",
        "code_type_local": "2",
        "type_local": "Appartement",
        "surface_reelle_bati": "50",
        "nombre_pieces_principales": "2",
        "nom_acquereur": BUYER,
    }
    return {**blank_row(src_row), **defaults, **overrides}


DIRECTORY_ROWS = [
    (2, "11", "Capitale", "75", "Centre", "75101", "Haut-Pré", None),
    (3, "93.0", "Côte", "6", " Rivage ", "6088", "Baie", None),
    (5, "93", "Côte", "06", "Rivage", "06029", "Anse", None),
]


def write_sheets(
    data_dir: str, sales: Iterable | None = (), directory=DIRECTORY_ROWS, census=()
) -> str:
    """Write the sales, directory and census source sheets. Skip the sales sheet if `sales` is None."""
    if sales is not None:
        write_parquet(table_path(data_dir, SALES.name), RAW_SALE_TYPES, sales)
    for sheet, extra_columns, records in (
        (DIRECTORY, ["com_code_suivant"], directory),
        (CENSUS, [], census),
    ):
        schema = {
            "src_row": INTEGER,
            **dict.fromkeys(sheet.cells + extra_columns, TEXT),
        }
        write_parquet(table_path(data_dir, sheet.name), schema, records)
    return data_dir


def header(table: str) -> str:
    return ";".join(TABLES_BY_NAME[table].columns)


def make_delivery(
    ids: Sequence[int] = (10, 11), price: int = 1000, **files: list[str] | None
) -> dict[str, list[str]]:
    """Build a valid CSV delivery with one property and sale per ID. `files` replaces whole files; None omits one."""
    sale_dates = ["2020-01-02", *["2020-06-30"] * len(ids)]
    records = {
        "region": ["11;Capitale"],
        "departement": ["75;Centre;11"],
        "commune": ["75101;75;101;Haut-Pré"],
        "population_commune": ["75101;16000;0;16000"],
        "type_local": ["1;Maison", "2;Appartement"],
        "bien": [
            f"{key};75101;3;;RUE;DES LILAS;75001;;50;2;{1 + i % 2}"
            for i, key in enumerate(ids)
        ],
        "vente": [
            f"{key};{key};1;{sale_date};Vente;{price};0"
            for key, sale_date in zip(ids, sale_dates)
        ],
    }
    lines_by_table = {
        name: [header(name), *lines] for name, lines in records.items()
    } | files
    return {
        f"{name}.csv": lines
        for name, lines in lines_by_table.items()
        if lines is not None
    }


def write_deliveries(
    data_dir: str, deliveries: Mapping[int, Mapping[str, list[str | None]]]
) -> str:
    """Write a `csv_record` table with the correct row count on each header record. None lines are skipped."""
    records = [
        (
            delivery_id,
            file_name,
            line_no,
            text,
            sum(map(bool, lines[1:])) if line_no == 1 else None,
        )
        for delivery_id, files in deliveries.items()
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]
    columns = ("delivery_id", "file_name", "line_no", "record_text", "announced_rows")
    write_parquet(
        table_path(data_dir, "csv_record"),
        dict(zip(columns, (INTEGER, TEXT, INTEGER, TEXT, INTEGER))),
        records,
    )
    return data_dir


def in_order(records: Iterable[Sequence]) -> list[tuple]:
    """Return records as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, records),
        key=lambda record: [(value is not None, value) for value in record],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting the given column expressions."""
    return in_order((df.selectExpr(*columns) if columns else df).collect())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-12
) -> None:
    """Assert that two multisets of rows are equal, comparing floats with a relative tolerance."""
    actual = in_order(actual)
    expected = in_order(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            a == b
            or isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def contains_text(root_dir: str, text: str) -> bool:
    """Return whether any file under `root_dir`, including Parquet files, contains `text`."""
    for path in filter(Path.is_file, Path(root_dir).rglob("*")):
        is_parquet = path.suffix == ".parquet"
        content = (
            str(pq.ParquetFile(path).read().to_pylist()).encode()
            if is_parquet
            else path.read_bytes()
        )
        if text.encode() in content:
            return True
    return False


def intermediate_tables(spark: SparkSession) -> set[Path]:
    """Return the directories of the materialised intermediate tables still on disk."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*/*"))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Force the code paths for tables too large to broadcast, and disable AQE partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, overrides):
        patch.setattr(frames, "TRIVIAL_BYTES", 0)
        patch.setattr(joins, "SAMPLE_FRACTION", 0.5)
        yield


@contextmanager
def stopped_at_commit(number: int = 1, committed: bool = False) -> Iterator[None]:
    """Inject a failure just before the n-th commit (just after if `committed`) and assert that the job raises it."""
    original_commit = Store.commit
    calls = []
    injected_error = RuntimeError("stopped by the test")

    def failing_commit(store: Store, **metadata: object) -> None:
        calls.append(store)
        if len(calls) < number or committed:
            original_commit(store, **metadata)
        if len(calls) == number:
            raise injected_error

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=str(injected_error)
    ):
        patch.setattr(Store, "commit", failing_commit)
        yield
    # A streaming query retains its exception, whose traceback would keep DuckDB alive and cause leak warnings at exit.
    injected_error.with_traceback(None)
