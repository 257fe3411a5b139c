import pytest
from arpent.frames import create_small_df
from arpent.model import BIEN, DEPARTEMENT, REGION
from arpent.operators import key_changes
from arpent.sources import catalog
from arpent.sources.tables import Warehouse
from tests.support import VALID_WAREHOUSE, home, rows, write_warehouse


def test_remap_keys_cascades_from_any_parent_table(spark, data):
    warehouse = Warehouse(
        spark, write_warehouse(data, bien=[home(key) for key in (1, 2, 3)])
    )
    mapping_df = create_small_df(
        spark, [(1, 50), (2, -5), (3, 60), (3, 61)], "old_id bigint, new_id bigint"
    )
    result = key_changes.remap_keys(warehouse, BIEN, mapping_df)
    assert [outcome for _, _, outcome, _, _ in rows(result.outcomes)] == [
        "applied",
        "refused",
        "refused",
        "refused",
    ]
    assert rows(result.tables["vente"], "id_vente", "id_bien") == [(1, 50), (2, 2)]

    mapping_df = create_small_df(spark, [("75", "7A")], "old_id string, new_id string")
    result = key_changes.remap_keys(warehouse, DEPARTEMENT, mapping_df)
    assert ("75101", "7A", "101", "Haut-Pré") in rows(result.tables["commune"])


def test_delete_unreferenced_keeps_referenced_parent_rows(spark, data):
    warehouse = Warehouse(
        spark,
        write_warehouse(data, region=[*VALID_WAREHOUSE["region"], ("00", "Vide")]),
    )
    result = key_changes.delete_unreferenced(
        warehouse,
        REGION,
        create_small_df(spark, [("11",), ("00",)], "code_region string"),
    )
    assert rows(result.outcomes) == [("00", 0, False, 1), ("11", 1, True, 0)]
    assert rows(result.tables["region"]) == VALID_WAREHOUSE["region"]
