"""Tests for warehouse upserts. The invalid records are synthetic."""

from decimal import Decimal

import pytest

from arpent.errors import InvalidOptionError
from arpent.plans import merges
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse
from tests.support import (
    header,
    rows,
    sale,
    stopped_at_commit,
    write_deliveries,
    write_sheets,
    write_warehouse,
)


def test_merge_applies_latest_valid_correction_and_is_idempotent(spark, data, out):
    write_warehouse(data, vente=[sale(1, 1), sale(1, 2), sale(2, 2), sale(None, 1)])
    corrections = {
        1: ["1;1;;;Vente;10;", "3;1;;;Vente;30;"],
        2: [
            "1;1;;;Vente;11;",
            "1;1;;;Vente;;",
            "2;1;;;Vente;cher;",
            "3;1",
            ";1;;;Vente;40;",
        ],
    }
    write_deliveries(
        data,
        {
            key: {"vente.csv": [header("vente"), *lines]}
            for key, lines in corrections.items()
        },
    )
    with stopped_at_commit():
        merges.merge_sale_corrections(spark, data, out)
    assert Store(spark, out).names() == []

    merged = merges.merge_sale_corrections(spark, data, out)
    assert rows(
        merged, "id_vente", "valeur_fonciere", "merge_action", "delivery_id"
    ) == [
        (None, 100_000, "kept", None),
        (1, None, "updated", 2),
        (2, 100_000, "kept", None),
        (3, 30, "inserted", 1),
    ]
    merges.merge_sale_corrections(spark, data, out)
    assert rows(Store(spark, out).read("vente")) == rows(
        merged.drop("merge_action", "delivery_id")
    )


def test_directory_merge_keeps_communes_missing_from_source(spark, data, out):
    existing = [
        ("75101", "75", "101", "Haut-Pré"),
        *[("06088", "06", "088", "Baie")] * 2,
        ("13001", "13", "001", "Mas"),
    ]
    write_sheets(write_warehouse(data, commune=existing))
    assert rows(
        merges.merge_directory_edition(spark, data, out),
        "id_commune",
        "merge_action",
        "biens",
    ) == [
        ("06029", "inserted", 0),
        ("06088", "updated", 1),
        ("13001", "absent", 0),
        ("75101", "unchanged", 1),
    ]
    rerun = merges.merge_directory_edition(spark, data, out)
    assert rows(rerun, "merge_action") == [("absent",), *[("unchanged",)] * 3]


def test_population_merge_reports_changes_and_preserves_warehouse_schema(
    spark, data, out
):
    census = [
        (2, "75", "101", "1", "0", "20 000"),
        (3, "75", "101", "1", "0", "1"),
        (4, "6", "88", None, None, "n.d."),
    ]
    write_sheets(write_warehouse(data), census=census)
    merged = merges.merge_population_edition(spark, data, out)
    assert [row[3:] for row in rows(merged)] == [
        (75_000, "kept", None, None),
        (None, "updated", 10_000, None),
        (20_000, "updated", 16_000, Decimal(25)),
    ]
    assert (
        Warehouse(spark, out).stored_columns()
        == Warehouse(spark, data).stored_columns()
    )


def test_preview_compares_each_sale_with_all_existing_rows_for_its_id(spark, data):
    write_warehouse(
        data, vente=[sale(1, 1, price=10), sale(1, 1, price=20), sale(2, 2, price=None)]
    )
    unchanged = ["1;1;;2020-03-01;Vente;20;", "2;2;;2020-03-01;Vente;;"]
    amended = "1;2;;2020-03-01;Vente;10;"
    repriced = "2;2;;2020-03-01;Vente;5;"
    new = "3;1;;;Vente;1;"
    invalid = "4;1"
    lines = {1: unchanged, 2: [amended, repriced, new, new, invalid]}
    write_deliveries(
        data, {key: {"vente.csv": [header("vente"), *lines[key]]} for key in lines}
    )
    assert rows(merges.preview_sale_corrections(spark, data)) == [
        (1, 0, 0, 0, 2),
        (2, 2, 1, 1, 0),
    ]


def test_rejects_circular_dependency_between_folders(spark, data, out):
    merges.merge_population_edition(spark, write_sheets(write_warehouse(data)), out)
    with pytest.raises(InvalidOptionError, match="builds on"):
        merges.merge_sale_corrections(spark, out, data)
