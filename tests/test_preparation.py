"""Tests for building the seven model tables from raw sheets. The dirty rows and the buyer name are synthetic."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from arpent.errors import IntegrityError, MissingColumnsError, MissingInputError
from arpent.functions.records import BYTE_ORDER_MARK
from arpent.operators import normalise
from arpent.plans import (
    cells,
    delivered_files,
    flow,
    incremental,
    loading,
    preparation,
    questions,
)
from arpent.sources import catalog, csv_files
from arpent.sources.store import Store
from arpent.sources.tables import table_path
from tests.support import (
    BUYER,
    DIRECTORY_ROWS,
    RAW_SALE_TYPES,
    blank_row,
    connect_duckdb,
    header,
    contains_text,
    raw_sale,
    rows,
    stopped_at_commit,
    write_parquet,
    write_sheets,
)

SALES = [
    raw_sale(
        9,
        valeur_fonciere=None,
        date_mutation="à préciser",
        code_type_local="3",
        type_local=None,
    ),
    raw_sale(4, code_departement="99"),
    blank_row(5),
    raw_sale(2),
    raw_sale(
        7,
        code_departement="75.0",
        code_commune=" 101\t",
        valeur_fonciere="5e5",
        type_local="APPARTEMENT",
    ),
]


def written_records(store: Store, table_name: str) -> list[str]:
    """Return a table's CSV records in part-file order, asserting that each part starts with the header."""
    records = []
    for part in sorted(
        Path(store.path("csv").removeprefix("file:"), f"{table_name}.csv").glob("*.csv")
    ):
        header_line, *data_lines = part.read_text("utf-8").splitlines()
        assert header_line == BYTE_ORDER_MARK + header(table_name)
        records += data_lines
    return records


def test_prepare_model_writes_sorted_tables_and_rerun_overwrites_them(spark, data, out):
    summary = preparation.prepare_model(spark, write_sheets(data, SALES), out)
    assert ("vente", "valeur_fonciere", 6, 3, 2, 1) in rows(summary)
    store = Store(spark, out)
    assert written_records(store, "vente") == [
        "1;1;1;2020-03-01;Vente;100000.50;",
        "2;2;1;2020-03-01;Vente;500000.00;",
        "3;3;1;;Vente;;",
    ]
    assert written_records(store, "departement") == ["06; Rivage ;93", "75;Centre;11"]
    assert written_records(store, "type_local") == ["2;Appartement", "3;Dépendance"]
    assert rows(store.read("rejected_sales"), "src_row", "id_commune") == [(4, "99088")]
    assert not contains_text(out, BUYER)

    summary = preparation.prepare_model(spark, write_sheets(data, []), out)
    assert ("vente", "id_vente", 1, 0, 0, 0) in rows(summary)
    assert written_records(Store(spark, out), "vente") == []


def test_errors_name_missing_inputs_and_columns(spark, data):
    with pytest.raises(MissingInputError, match="raw_mutation"):
        preparation.prepare_model(spark, write_sheets(data, None))
    partial_schema = {
        name: dtype
        for name, dtype in RAW_SALE_TYPES.items()
        if name not in ("voie", "btq", "no_voie")
    }
    write_parquet(table_path(data, "raw_mutation"), partial_schema, SALES)
    for job in (preparation.prepare_model, cells.minimise_sales):
        with pytest.raises(MissingColumnsError, match="btq, no_voie, voie$"):
            job(spark, data)


def test_nothing_is_written_when_integrity_check_fails(spark, data, out, monkeypatch):
    build_region = normalise.build_region
    monkeypatch.setattr(
        normalise,
        "build_region",
        lambda sheet: build_region(sheet).filter("code_region = '11'"),
    )
    with pytest.raises(
        IntegrityError, match="orphan_values on departement.code_region"
    ):
        preparation.prepare_model(spark, write_sheets(data, SALES), out)
    assert not Path(out).exists()


@pytest.mark.parametrize("job", [preparation.route_sales, cells.minimise_sales])
def test_copies_of_raw_rows_exclude_buyer_name(spark, data, out, job):
    assert job(spark, write_sheets(data, SALES), out).count() == 4
    assert contains_text(out, "DES LILAS")
    assert not contains_text(out, BUYER)


def test_rejected_sales_are_recovered_by_key_or_unique_name(spark, data):
    directory = [
        *DIRECTORY_ROWS,
        (9, "1", "R", "971", "D", "97101", "Îlet", None),
        (10, "1", "R", "2A", "D", "2A004", "L'Étang-Bleu", None),
        (11, "1", "R", "75", "D", "75102", "HAUT PRE", None),
    ]
    sales = [
        raw_sale(1, code_departement="971", code_commune="101"),
        raw_sale(
            2,
            code_departement="2a",
            code_commune="4",
            nom_commune="L E\N{COMBINING ACUTE ACCENT}TANG BLEU",
        ),
        raw_sale(3, code_departement="75", code_commune="999", nom_commune="HAUT-PRÉ"),
        raw_sale(4, code_departement=None, code_commune=None, nom_commune="BAIE"),
    ]
    assert rows(
        preparation.recover_rejected_sales(spark, write_sheets(data, sales, directory))
    ) == [
        (1, "971101", "overseas", "97101"),
        (2, "2a004", "name", "2A004"),
        (3, "75999", None, None),
        (4, None, None, None),
    ]


def test_buyer_leak_scan_ignores_case_and_whitespace(spark, data):
    sales = [
        raw_sale(1, voie="CHEZ zorbalix\n quentelle"),
        raw_sale(2, voie="ZORBALIX"),
        raw_sale(3, nom_acquereur=" "),
    ]
    assert rows(cells.buyer_leak_scan(spark, write_sheets(data, sales))) == [
        (1, "voie", "sales.xlsx")
    ]


def test_monthly_batches_continue_id_sequence_after_interruption(spark, data, out):
    arrivals = {
        9: "2020-01-31 23:59",
        3: "2020-02-01 00:00",
        1: "2020-02-20 08:00",
        2: "2020-04-05 08:00",
    }
    sales = [
        raw_sale(row, received_at=timestamp) for row, timestamp in arrivals.items()
    ]
    write_sheets(
        data,
        [*sales, raw_sale(5, code_departement="99", received_at="2020-02-02 08:00")],
    )

    with stopped_at_commit(2):
        incremental.prepare_sales_incrementally(
            spark, data, out, before=date(2020, 4, 20)
        )
    assert Store(spark, out).notes == {
        "batches": ["2020-01-01"],
        "batch_rows": {"2020-01-01": 1},
        "last_id": 1,
    }

    for _ in range(2):
        stored = incremental.prepare_sales_incrementally(spark, data, out, runs=1)
        assert rows(stored, "id_vente", "month(batch_month)", "src_row") == [
            (1, 1, 9),
            (2, 2, 1),
            (3, 2, 3),
            (4, 4, 2),
        ]
    store = Store(spark, out)
    assert (store.version, store.notes["last_id"]) == (2, 4)
    assert (
        rows(store.read("vente"), "id_bien")
        == rows(store.read("bien"), "id_bien")
        == [(1,), (2,), (3,), (4,)]
    )
    assert rows(store.read("rejected_sales"), "src_row") == [(5,)]
    assert not contains_text(out, BUYER)


def test_late_arriving_rows_for_processed_month_are_loaded(spark, data, out):
    early = [
        raw_sale(1, received_at="2020-02-03"),
        raw_sale(2, received_at="2020-02-03", code_commune="999"),
    ]
    late = [
        raw_sale(3, received_at="2020-02-20"),
        raw_sale(4, received_at="2020-03-01"),
    ]
    for sales in (early, early + late, early + late):
        stored = incremental.prepare_sales_incrementally(
            spark, write_sheets(data, sales), out, runs=1
        )
    assert rows(stored, "id_vente", "month(batch_month)", "src_row") == [
        (1, 2, 1),
        (2, 2, 3),
        (3, 3, 4),
    ]
    store = Store(spark, out)
    assert (store.version, rows(store.read("rejected_sales"), "src_row")) == (2, [(2,)])


def test_csv_parts_are_in_key_order_without_redundant_sort(
    spark, sample_dir, out, monkeypatch
):
    sort_keys = []
    monkeypatch.setattr(
        csv_files, "in_order", lambda df, key: sort_keys.append(key) or df.orderBy(key)
    )
    preparation.prepare_model(spark, sample_dir, out)
    assert not {"id_bien", "id_vente"} & set(sort_keys)
    store = Store(spark, out)
    for name in ("bien", "vente"):
        parts = sorted(
            Path(store.path("csv").removeprefix("file:"), f"{name}.csv").glob("[!._]*")
        )
        ids = [
            int(fields[0])
            for part in parts
            for fields in list(csv.reader(part.open(), delimiter=";"))[1:]
        ]
        assert len(parts) > 1 and ids == list(range(1, store.notes["rows"][name] + 1))


def test_pipeline_resumes_without_rerunning_completed_stages(spark, data, out):
    write_sheets(data, SALES)
    for _ in flow.STAGES:
        with stopped_at_commit(committed=True):
            flow.sheets_to_price_ranking(spark, data, out, schema="resumed")
    spark.sql("DROP SCHEMA resumed CASCADE")

    ranking = flow.sheets_to_price_ranking(spark, data, out)
    assert list(map(tuple, ranking.collect())) == [
        ("75", "Centre", 10_000),
        ("06", "Rivage", Decimal("2000.01")),
    ]
    assert [Store(spark, f"{out}/{stage}").version for stage in flow.STAGES] == [
        1,
        1,
        1,
        1,
    ]
    assert rows(Store(spark, f"{out}/verification").read("errors"), "kind") == [
        ("bad_dates",),
        ("bad_types",),
    ]
    assert len(Store(spark, f"{out}/report").names()) == 12
    assert len(catalog.declared_constraints(spark, "resumed")) == 13
    assert spark.table("resumed.vente").count() == 3
    assert not contains_text(out, BUYER)


def test_each_step_reads_output_of_previous_step(spark, data, tmp_path):
    clean_dir = str(tmp_path / "clean")
    loaded_dir = str(tmp_path / "loaded")
    house = raw_sale(
        2, date_mutation="30/06/2020", code_type_local="1", type_local="Maison"
    )
    preparation.prepare_model(
        spark,
        write_sheets(data, [raw_sale(1, date_mutation="20200102"), house]),
        clean_dir,
    )
    assert rows(delivered_files.verify_clean_files(spark, clean_dir), "verdict") == [
        ("VALIDÉ",)
    ]
    for _ in range(2):
        loading.import_clean_files(spark, clean_dir, loaded_dir)
    assert rows(questions.sales_by_region(spark, loaded_dir)) == [("Côte", 1)]


def test_ambiguous_dates_are_resolved_from_arrival_time(spark, sample_dir, data):
    with connect_duckdb(sample_dir) as connection:
        connection.sql("""
            CREATE TABLE known AS SELECT *, try_cast(date_mutation AS DATE) AS truth, hash(src_row) % 8 AS lot
            FROM raw_mutation WHERE date_mutation LIKE '20__-%' AND truth IS NOT NULL
        """)
        connection.sql("""
            SELECT * EXCLUDE (truth, lot) REPLACE (CASE lot
                WHEN 0 THEN strftime(truth, '%d/%m/%Y') WHEN 1 THEN strftime(truth, '%m/%d/%Y') ELSE date_mutation
            END AS date_mutation) FROM known
        """).write_parquet(table_path(data, "raw_mutation"))
        expected_dates = dict(
            connection.sql("SELECT src_row, truth FROM known").fetchall()
        )

    resolved = cells.resolve_ambiguous_dates(spark, data).collect()
    assert len(resolved) > 500
    assert sum(
        row.month_first == expected_dates[row.src_row] for row in resolved
    ) < 0.6 * len(resolved)
    assert sum(
        row.date_mutation == expected_dates[row.src_row] for row in resolved
    ) > 0.9 * len(resolved)
