"""Compare streaming jobs with their batch SQL equivalents, using out-of-order file input and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from arpent.errors import MissingInputError
from arpent.sources.store import Store
from arpent.sources.tables import table_path
from arpent.streaming import intake, results_sql, sales
from tests.support import (
    BUYER,
    assert_same_rows,
    connect_duckdb,
    contains_text,
    raw_sale,
    rows,
    stopped_at_commit,
    write_sheets,
)

STREAMS = {
    intake.stream_clean_sales: ("raw_mutation", results_sql.CLEAN_SALES),
    intake.stream_monthly_prices: ("raw_mutation", results_sql.MONTHLY_PRICES),
    intake.stream_distinct_sales: ("raw_mutation", results_sql.DISTINCT_SALES),
    intake.stream_intake_quality: ("raw_mutation", results_sql.DAILY_INTAKE),
    sales.stream_active_communes: ("vente", results_sql.ACTIVE_QUARTERS),
    sales.stream_latest_sale: ("vente", results_sql.LATEST_SALES),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, sample_dir, data, out, job, monkeypatch
):
    monkeypatch.setattr("arpent.sources.store._PIECES_PER_MERGE", 2)
    table, reference_sql = STREAMS[job]
    for static_table in ("raw_geographie", "bien", "commune"):
        shutil.copy(table_path(sample_dir, static_table), data)
    source = pq.read_table(table_path(sample_dir, table))
    input_dir = Path(table_path(data, table))
    batch_indices = np.array_split(np.random.default_rng(1).permutation(len(source)), 3)

    input_dir.mkdir()
    assert job(spark, data, out).isEmpty()
    for batch_id in (0, 1):
        pq.write_table(
            source.take(batch_indices[batch_id]), input_dir / f"{batch_id}.parquet"
        )
    with stopped_at_commit(committed=True):
        job(spark, data, out, files_per_batch=1)
    with stopped_at_commit():
        job(spark, data, out, files_per_batch=1)
    pq.write_table(source.take(batch_indices[2]), input_dir / "2.parquet")
    result_df = job(spark, data, out)

    with connect_duckdb(sample_dir) as connection:
        expected = connection.sql(reference_sql)
        assert_same_rows(
            result_df.select(*expected.columns).collect(), expected.fetchall()
        )
    store = Store(spark, out)
    assert store.notes["batch"] == 2
    appended_tables = {"kept_sales", "rejected_sales", "distinct_sales"}.intersection(
        store.names()
    )
    assert all(len(store.paths(name)) == 1 for name in appended_tables)


def test_valid_and_rejected_rows_are_written_separately_without_buyer_name(
    spark, data, out
):
    intake.stream_clean_sales(
        spark, write_sheets(data, [raw_sale(1), raw_sale(2, code_commune="999")]), out
    )
    store = Store(spark, out)
    assert [
        rows(store.read(name), "src_row") for name in ("kept_sales", "rejected_sales")
    ] == [[(1,)], [(2,)]]
    assert not contains_text(out, BUYER)


def test_deduplication_ignores_whitespace_and_buyer_but_not_leading_zeros(
    spark, data, out
):
    duplicates = [
        raw_sale(1),
        raw_sale(2, voie=" DES LILAS", btq="nan", nom_acquereur=None),
        raw_sale(3, no_disposition="1.0"),
    ]
    write_sheets(data, [*duplicates, raw_sale(4, no_disposition="01")])
    assert rows(intake.stream_distinct_sales(spark, data, out), "src_row > 3") == [
        (False,),
        (True,),
    ]
    assert not contains_text(out, BUYER)


def test_missing_source_raises(spark, data):
    with pytest.raises(MissingInputError):
        sales.stream_latest_sale(spark, data)
