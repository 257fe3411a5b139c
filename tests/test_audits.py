from pathlib import Path

import pytest

from arpent.model import TEXT
from arpent.operators import checks
from arpent.plans import audits
from arpent.sources.store import Store
from arpent.sources.tables import table_path
from tests.support import (
    VALID_WAREHOUSE,
    column_types,
    home,
    rows,
    sale,
    write_parquet,
    write_warehouse,
)

ROW_COUNTS = {name: len(records) for name, records in VALID_WAREHOUSE.items()}


def failed_checks(report) -> dict:
    return {
        (row.check_name, row.subject): row.observed
        for row in report.collect()
        if row.statut != "OK"
    }


def test_valid_warehouse_passes_all_checks(spark, data, out):
    write_warehouse(data)
    assert (
        rows(audits.audit_warehouse(spark, data, ROW_COUNTS), "statut")
        == [("OK",)] * 28
    )
    assert (
        rows(audits.verify_database(spark, data, out, ROW_COUNTS), "statut")
        == [("OK",)] * 35
    )
    assert rows(Store(spark, out).read("type_distribution")) == [
        ("Appartement", 1),
        ("Maison", 1),
    ]
    assert (
        rows(audits.integrity_gate(spark, data), "problems", "blocks")
        == [(0, False)] * 20
    )
    assert (
        rows(audits.enforce_constraints(spark, data))
        == rows(audits.list_key_defects(spark, data))
        == []
    )


def test_duplicate_counts_differ_by_check(spark, data):
    write_warehouse(
        data, region=[(key, "x") for key in ("11", "11", "11", "11", "93", None, None)]
    )
    assert ("region", 2, "A CONTROLER") in rows(audits.check_null_keys(spark, data))
    assert ("region", 2, "A CONTROLER") in rows(
        audits.check_duplicate_keys(spark, data)
    )
    assert ("region", 2, 3, "A CONTROLER") in rows(
        audits.check_surplus_rows(spark, data)
    )
    assert ("region", "code_region", "duplicate_key", 4) in rows(
        audits.enforce_constraints(spark, data)
    )


def test_orphan_counts_differ_by_check(spark, data):
    keys = [1, 9, 9, None]
    bien = [home(row_id, kind=key) for row_id, key in enumerate(keys)]
    write_warehouse(
        data, bien=bien, vente=[sale(row_id, key) for row_id, key in enumerate(keys)]
    )

    def nonzero_counts(report) -> list[int]:
        return [count for _, count, _ in rows(report) if count]

    assert nonzero_counts(audits.check_orphan_rows(spark, data)) == [2, 3]
    assert nonzero_counts(audits.check_orphan_rows(spark, data, strict=True)) == [3, 3]
    assert nonzero_counts(audits.check_orphan_values(spark, data)) == [1, 1]


def test_audits_report_empty_tables_missing_tables_and_extra_columns(spark, data):
    write_warehouse(data, vente=[])
    write_parquet(
        table_path(data, "bien"),
        {**column_types("bien"), "Nom_Acquereur": TEXT},
        VALID_WAREHOUSE["bien"],
    )
    Path(table_path(data, "type_local")).unlink()
    common = {
        ("rows", "vente"): 0,
        ("rows", "type_local"): 0,
        ("null_keys", "vente"): None,
        ("null_keys", "type_local"): None,
        ("orphan_rows", "bien_sans_type_local"): 2,
    }
    assert failed_checks(audits.audit_warehouse(spark, data, ROW_COUNTS)) == {
        **common,
        ("sensitive_columns", "all"): 1,
    }
    assert failed_checks(
        audits.verify_database(spark, data, expected_rows=ROW_COUNTS)
    ) == {
        **{
            check: count if count is None else str(count)
            for check, count in common.items()
        },
        ("structure", "tables"): "6",
        ("structure", "columns"): "32",
        ("structure", "sensitive"): "1",
        **{("surplus_rows", table): None for table in ("vente", "type_local")},
        **{("period", bound): None for bound in ("first", "last")},
        **{("labels", label): None for label in ("Maison", "Appartement", "other")},
    }


def test_only_the_first_failing_gate_check_blocks(spark, data):
    communes = [*VALID_WAREHOUSE["commune"], (" NaN ", "", "1", "x")]
    report = audits.integrity_gate(
        spark, write_warehouse(data, commune=communes, vente=[sale(1, 9), sale(1, 9)])
    )
    assert [row for row in rows(report) if row[4]] == [
        (5, "empty_key", "commune", "id_commune", 1, True),
        (14, "duplicate_key", "vente", "id_vente", 1, False),
        (20, "orphan_values", "vente", "id_bien", 1, False),
    ]


def test_limits_are_inclusive_and_count_code_points(spark, data):
    emoji = "\N{HOUSE BUILDING}"
    bien = [
        home(1, rooms=65_535, area=-1, btq=emoji * 10),
        home(2, rooms=65_536, numero_voie=-1, code_postal="750011"),
    ]
    write_warehouse(
        data,
        bien=bien,
        vente=[sale(1, 1, None, nature_mutation="", nombre_lots=2**32 - 1)],
    )
    assert rows(audits.enforce_constraints(spark, data)) == [
        ("bien", "code_postal", "too_long", 1),
        ("bien", "nombre_pieces_principales", "out_of_range", 1),
        ("bien", "numero_voie", "out_of_range", 1),
        ("vente", "date_mutation", "not_null", 1),
    ]


@pytest.mark.parametrize(
    ("days", "status"),
    [
        (["2020-01-02", "2020-03-01", "2020-06-30"], "OK"),
        (["2020-01-03", "2020-03-01", "2020-06-30"], "A CONTROLER"),
        (["2020-01-02", None, "2020-06-30"], "A CONTROLER"),
        (["2020-01-02", "2020-06-30"], "A CONTROLER"),
    ],
)
def test_date_coverage(spark, data, days, status):
    write_warehouse(data, vente=[sale(1, 1, day) for day in days])
    assert (
        audits.check_date_coverage(spark, data, expected_sales=3).first().statut
        == status
    )


@pytest.mark.parametrize(
    ("codes", "missing", "unexpected"),
    [([1, 2, 2], 0, 0), ([1], 1, 0), ([1, 2, 3], 0, 1), ([1, 2, None], 0, 1)],
)
def test_code_domain(spark, data, codes, missing, unexpected):
    write_warehouse(data, bien=[home(1, kind=code) for code in codes])
    status = "A CONTROLER" if missing or unexpected else "OK"
    assert rows(audits.check_code_domain(spark, data)) == [
        (missing, unexpected, status)
    ]


def test_label_matching_ignores_case_and_accents(spark, data):
    write_warehouse(data, type_local=[(1, "MAÎSON"), (2, "Appartement "), (3, None)])
    assert rows(audits.check_label_domain(spark, data), "subject", "observed") == [
        ("Appartement", 0),
        ("Maison", 1),
        ("other", 1),
    ]


def test_detects_sensitive_column_names(spark):
    columns_df = checks.list_columns(
        spark, {"t": ["nom_acquereur", "Prenom", "buyer_id", "nom_region", "prénom"]}
    )
    sensitive_df = columns_df.filter(checks.is_sensitive("column_name"))
    assert rows(sensitive_df, "column_name") == [
        ("Prenom",),
        ("buyer_id",),
        ("nom_acquereur",),
    ]
