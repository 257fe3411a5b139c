"""Tests that intermediate tables are deleted as soon as they are no longer needed, and that no other data is."""

import pytest

from arpent.operators.graph import connected_components
from arpent.session import run_concurrently
from arpent.sources.scratch import (
    discard,
    materialise_with_cleanup,
    materialise,
    working_tables,
)
from arpent.sources.tables import table_path
from arpent.streaming.sales import stream_active_communes
from tests.support import (
    VALID_WAREHOUSE,
    column_types,
    intermediate_tables,
    rows,
    sale,
    write_parquet,
)


def test_only_materialised_tables_can_be_discarded(spark, out):
    spark.range(3).write.parquet(out)
    before = intermediate_tables(spark)
    external_df = spark.read.parquet(out)
    materialised_df = materialise(spark.range(2))
    discard(external_df, materialised_df.filter("id > 0"))
    assert (external_df.count(), materialised_df.count()) == (3, 2)
    discard(materialised_df, materialised_df)
    assert intermediate_tables(spark) == before


def test_materialise_with_cleanup_keeps_only_input_and_result(spark):
    def double_ids(df):
        return materialise(df.selectExpr("2 * id AS id"))

    input_df = materialise(spark.range(3))
    before = intermediate_tables(spark)
    result = materialise_with_cleanup(
        lambda: double_ids(materialise_with_cleanup(double_ids, input_df))
    )
    assert (rows(result), input_df.count()) == ([(0,), (4,), (8,)], 3)
    assert len(intermediate_tables(spark) - before) == 1


def test_working_tables_from_other_threads_are_cleaned_up_on_failure(spark):
    before = intermediate_tables(spark)
    with pytest.raises(ZeroDivisionError), working_tables():
        run_concurrently(spark, [lambda: materialise(spark.range(1)), lambda: 1 / 0])
    assert intermediate_tables(spark) == before


def test_graph_contraction_keeps_edges_from_only_one_iteration(spark):
    before = intermediate_tables(spark)
    labels = connected_components(spark.range(40).selectExpr("id AS a", "id + 1 AS b"))
    assert labels.groupBy("component").count().first()["count"] == 41
    remaining_schemas = [
        spark.read.parquet(str(path)).columns
        for path in intermediate_tables(spark) - before
    ]
    assert remaining_schemas.count(["a", "b"]) == 1


def test_stream_keeps_only_lookup_table_between_micro_batches(spark, data):
    for name in ("bien", "commune"):
        write_parquet(table_path(data, name), column_types(name), VALID_WAREHOUSE[name])
    for day in (1, 2, 3):
        path = f"{table_path(data, 'vente')}/{day}.parquet"
        write_parquet(path, column_types("vente"), [sale(day, 1, f"2020-01-0{day}")])
    before = intermediate_tables(spark)
    active = stream_active_communes(spark, data, files_per_batch=1, min_sales=2)
    assert rows(active, "nombre_ventes", "day(reached_on)") == [(3, 2)]
    assert len(intermediate_tables(spark) - before) == 1
