"""Tests for loading deliveries. The invalid files are synthetic."""

import pytest

from arpent.errors import CatalogError
from arpent.model import TABLES
from arpent.plans import loading
from arpent.sources import catalog
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse
from tests.support import (
    BUYER,
    make_delivery,
    header,
    contains_text,
    rows,
    stopped_at_commit,
    write_deliveries,
    write_warehouse,
)


def outcomes(summary) -> dict[int, str]:
    return dict(rows(summary, "delivery_id", "outcome"))


def imported_sales(spark, out) -> list[tuple]:
    return rows(
        Store(spark, out).read("vente"), "delivery_id", "id_vente", "valeur_fonciere"
    )


def test_delivery_load_is_atomic(spark, data, out):
    cases = [
        (make_delivery(), "loaded"),
        (make_delivery(ids=[]), "loaded"),
        (
            make_delivery(region=None, type_local=[header("type_local"), "x;Maison"]),
            "bad_layout",
        ),
        (make_delivery(region=[header("region"), "11"]), "bad_record"),
        (make_delivery(type_local=[header("type_local"), "1.0;Maison"]), "bad_record"),
        (make_delivery(region=[header("region"), "11;nan"]), "violation"),
        (make_delivery(region=[header("region"), "11;" + "x" * 101]), "violation"),
        (
            make_delivery(type_local=[header("type_local"), "1;a", "2;b", "+02;c"]),
            "violation",
        ),
        (make_delivery(type_local=[header("type_local"), "1;Maison"]), "violation"),
        (make_delivery(ids=[-1]), "violation"),
    ]
    write_deliveries(
        data, {delivery_id: files for delivery_id, (files, _) in enumerate(cases)}
    )
    summary = loading.import_clean_files(spark, data, out).collect()
    assert {(row.delivery_id, row.outcome) for row in summary} == {
        (n, outcome) for n, (_, outcome) in enumerate(cases)
    }
    assert all(
        row.stored_rows == (row.csv_rows if row.outcome == "loaded" else 0)
        for row in summary
    )
    assert imported_sales(spark, out) == [(0, 10, 1000), (0, 11, 1000)]


def test_reload_overwrites_only_its_delivery_unless_rejected_or_interrupted(
    spark, data, out
):
    loading.import_clean_files(
        spark,
        write_deliveries(data, {key: make_delivery([key]) for key in (1, 2, 3)}),
        out,
    )
    write_deliveries(
        data, {1: make_delivery([1, 5], price=2000), 2: make_delivery([2], region=None)}
    )
    with stopped_at_commit():
        loading.import_clean_files(spark, data, out)
    assert imported_sales(spark, out) == [(1, 1, 1000), (2, 2, 1000), (3, 3, 1000)]
    loading.import_clean_files(spark, data, out)
    assert imported_sales(spark, out) == [
        (1, 1, 2000),
        (1, 5, 2000),
        (2, 2, 1000),
        (3, 3, 1000),
    ]


def test_append_enforces_constraints_across_existing_and_new_rows(spark, data, out):
    loading.import_clean_files(
        spark,
        write_deliveries(data, {1: make_delivery([1]), 2: make_delivery([1])}),
        out,
    )
    empty_dimensions = {table.name: [header(table.name)] for table in TABLES[:5]}
    write_deliveries(
        data,
        {
            1: make_delivery([2], **empty_dimensions),
            2: make_delivery([1], **empty_dimensions),
        },
    )
    assert outcomes(loading.import_clean_files(spark, data, out, mode="append")) == {
        1: "loaded",
        2: "violation",
    }
    assert imported_sales(spark, out) == [(1, 1, 1000), (1, 2, 1000), (2, 1, 1000)]
    with pytest.raises(ValueError, match="mode"):
        loading.import_clean_files(spark, data, out, mode="merge")


def test_deliveries_append_in_order_and_rejections_do_not_block_later_ones(
    spark, data, out
):
    def with_new_commune(ids: list[int], name: str) -> dict:
        return make_delivery(
            ids,
            commune=[
                header("commune"),
                "75101;75;101;Renommée",
                f"75102;75;102;{name}",
            ],
        )

    deliveries = {
        1: with_new_commune([2, 10], "Refusée"),
        2: with_new_commune([10, 11], "Première"),
        3: make_delivery([11, 12]),
        4: with_new_commune([12, 13], "Seconde"),
        5: make_delivery([13, 14]),
        6: make_delivery([14, 15], region=None),
        7: make_delivery([14, 15]),
    }
    write_deliveries(write_warehouse(data), deliveries)
    with stopped_at_commit():
        loading.append_clean_files(spark, data, out)
    assert rows(loading.append_clean_files(spark, data, out)) == [
        (1, "duplicate_key", 0, 0, 0, 2),
        (2, "appended", 1, 2, 2, 4),
        (3, "duplicate_key", 0, 0, 0, 4),
        (4, "appended", 0, 2, 2, 6),
        (5, "duplicate_key", 0, 0, 0, 6),
        (6, "bad_layout", 0, 0, 0, 6),
        (7, "appended", 0, 2, 2, 8),
    ]

    assert (
        "appended"
        not in outcomes(loading.append_clean_files(spark, data, out)).values()
    )
    warehouse = Warehouse(spark, out)
    assert [key for (key,) in rows(warehouse["vente"], "id_vente")] == [
        1,
        2,
        *range(10, 16),
    ]
    assert rows(
        warehouse["commune"].filter("code_departement = '75'"), "nom_commune"
    ) == [("Haut-Pré",), ("Première",)]


def test_publish_combines_deliveries_and_quarantines_invalid_records(spark, data, out):
    sales = [
        header("vente"),
        "10;10;1;;Vente;2000;0",
        "010;10;1;;Vente;3000;0",
        ";10;1;;Vente;4000;0",
    ]
    sales += ["11;11;1;;Vente;cher;0", f"12;12;1;;Vente;1;0;{BUYER}"]
    with_buyer = [header("vente") + ";nom_acquereur", f"11;11;1;;Vente;5000;0;{BUYER}"]
    write_deliveries(
        data,
        {1: make_delivery(), 2: {"vente.csv": sales}, 3: {"vente.csv": with_buyer}},
    )

    assert ("vente", 7, 7, 2, 1, 4) in rows(
        loading.publish_warehouse(spark, data, out, "pooled")
    )
    prices = spark.sql("SELECT id_vente, valeur_fonciere FROM pooled.vente")
    assert rows(prices) == [(None, 4000), (10, 2000), (10, 3000), (11, 1000)]
    for table in TABLES:
        assert spark.table(f"pooled.{table.name}").dtypes == [
            (field.name, field.type) for field in table.fields
        ]
    quarantined = rows(Store(spark, out).read("set_aside").drop("fields"))
    assert quarantined == [
        (2, "vente.csv", 5, "bad_cell"),
        (2, "vente.csv", 6, "ragged"),
    ]
    assert not contains_text(out, BUYER)


def test_schema_reset_is_opt_in_and_limited_to_owned_schema(spark, data, out):
    write_deliveries(data, {1: make_delivery()})
    loading.publish_warehouse(spark, data, out, "own")
    spark.sql("CREATE VIEW own.extra AS SELECT 1")
    loading.publish_warehouse(spark, data, out, "own")
    assert spark.catalog.tableExists("own.extra")
    loading.publish_warehouse(spark, data, out, "own", reset=True)
    assert not spark.catalog.tableExists("own.extra")
    assert (
        Store(spark, out, version=1).read("vente").count()
        == spark.table("own.vente").count()
        == 2
    )

    spark.range(3).write.saveAsTable("own.notes")
    with pytest.raises(CatalogError, match="would delete"):
        catalog.publish(Store(spark, out), "own", reset=True)
    assert spark.table("own.notes").count() == 3

    spark.sql("CREATE SCHEMA theirs")
    spark.sql("CREATE VIEW theirs.vente AS SELECT 1")
    for reset in (True, False):
        with pytest.raises(CatalogError):
            catalog.publish(Store(spark, out), "theirs", reset)
    assert rows(spark.table("theirs.vente")) == [(1,)]


def test_reset_never_deletes_external_files_in_schema_location(spark, data, out):
    write_deliveries(data, {1: make_delivery()})
    loading.publish_warehouse(spark, data, f"{out} 100%", "squatted")
    location = dict(spark.sql("DESCRIBE SCHEMA squatted").collect())["Location"]
    spark.range(3).write.parquet(location)
    with pytest.raises(CatalogError, match="would delete the folder"):
        catalog.publish(Store(spark, f"{out} 100%"), "squatted", reset=True)
    assert spark.read.parquet(location).count() == 3


def test_long_chain_of_overlapping_deliveries_triggers_few_spark_jobs(spark, data):
    write_deliveries(
        write_warehouse(data),
        {i: make_delivery(ids=(10 + i, 11 + i)) for i in range(100)},
    )
    spark.sparkContext.setJobGroup("chain", "overlapping deliveries")
    actual = rows(loading.append_clean_files(spark, data), "delivery_id", "outcome")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert actual == [(i, "duplicate_key" if i % 2 else "appended") for i in range(100)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 80
