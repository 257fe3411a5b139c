"""Test drift detection between the warehouse and a schema, database or second copy."""

import pytest
from arpent.operators import drift
from arpent.plans import loading
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse
from tests.support import (
    make_delivery,
    home,
    nothing_is_small,
    rows,
    count_shuffled_rows,
    write_deliveries,
    write_warehouse,
)


def drifted_objects(objects_df) -> list[tuple]:
    return rows(objects_df.filter("state <> 'ok'"))


def test_reconciliation_compares_distinct_values_per_key(spark, data, out, tmp_path):
    source = [
        home(1),
        home(1),
        home(2, voie=""),
        home(3),
        home(3, rooms=4),
        home(4),
        home(None),
    ]
    target = [home(1), home(2), home(3), home(5), home(6), home(None, rooms=9)]
    source_dir = write_warehouse(str(tmp_path / "other"), bien=source)
    summary_df = loading.reconcile_model_copies(
        spark, write_warehouse(data, bien=target), out, source_dir
    )
    assert summary_df.count() == 33
    assert rows(summary_df.filter("differing_keys > 0")) == [
        ("bien", "nombre_pieces_principales", 7, 6, 1, 2, 3, 1),
        ("bien", "voie", 7, 6, 1, 2, 3, 1),
    ]
    store = Store(spark, out)
    assert rows(store.read("one_sided_keys"), "key", "side") == [
        ("4", "source"),
        ("5", "target"),
        ("6", "target"),
    ]
    assert rows(store.read("differing_keys")) == [
        ("bien", "2", ["voie"]),
        ("bien", "3", ["nombre_pieces_principales"]),
    ]


def test_reconciles_latest_deliveries_against_warehouse_by_default(spark, data):
    write_deliveries(
        write_warehouse(data),
        {1: make_delivery((1, 2), price=5), 2: make_delivery((1, 9), price=100_000)},
    )
    price_summary_df = loading.reconcile_model_copies(spark, data).filter(
        "column_name = 'valeur_fonciere'"
    )
    assert rows(price_summary_df) == [("vente", "valeur_fonciere", 3, 2, 1, 0, 2, 1)]


def test_large_table_reconciliation_limits_shuffle_by_unpivoting_only_duplicate_keys(
    spark, data, tmp_path
):
    common_rows = [*map(home, range(1000)), home(7, rooms=9), home(None)]
    duplicates = [*[home(7, rooms=5)] * 500, home(-1), home(-1), home(None, rooms=9)]
    source = write_warehouse(data, bien=[*common_rows, *duplicates, home(-2, voie="a")])
    target = write_warehouse(
        str(tmp_path / "other"), bien=[*common_rows, home(-2, voie="a ")]
    )
    with nothing_is_small(spark):
        diff_df = drift.reconcile_tables(
            Warehouse(spark, source), Warehouse(spark, target)
        ).filter("table_name = 'bien'")
        assert 0 < count_shuffled_rows(diff_df) < 3 * 2500
        actual = rows(diff_df)
    assert len(actual) == 1003
    assert [row[1:] for row in actual if row[2:] != (1, 1, [])] == [
        (None, 2, 1, []),
        ("-1", 2, 0, []),
        ("-2", 1, 1, ["voie"]),
        ("7", 502, 2, ["nombre_pieces_principales"]),
    ]
