"""Tests for the physical plan properties that jobs need in order to scale to 1000x the data."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from arpent.operators import normalise
from arpent.operators.market import Market
from arpent.plans import (
    analyses,
    audits,
    cells,
    delivered_files,
    preparation,
    questions,
)
from arpent.sources.scratch import materialise
from arpent.sources.tables import Warehouse, table_path
from arpent.streaming import sales as sale_streams
from tests.support import (
    column_types,
    home,
    nothing_is_small,
    rows,
    sale,
    settings,
    write_parquet,
    write_warehouse,
)

CLEANING_JOBS = [
    cells.clean_text,
    cells.pad_codes,
    cells.coerce_integers,
    cells.coerce_decimals,
    cells.coerce_dates,
]


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain_job(job, data_dir: str = sample_dir) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            job(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain_job


def scan(plan_text: str, table: str) -> str:
    (line,) = [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    return line


def ancestor_operators(plan_text: str, line: str) -> list[str]:
    """Return the given plan line followed by its ancestor operators, nearest first."""
    lines = [
        plan_line
        for plan_line in plan_text.splitlines()
        if re.match(r"[ :]*[+:]- ", plan_line)
    ]
    operators = [line]
    for candidate in reversed(lines[: lines.index(line)]):
        if (
            re.search(r"\w", candidate).start()
            < re.search(r"\w", operators[-1]).start()
        ):
            operators.append(candidate)
    return operators


def joined_sales(spark, data_dir: str):
    return Market(Warehouse(spark, data_dir)).sales()


@pytest.fixture(scope="module")
def repeated_sales(tmp_path_factory) -> str:
    """Write a warehouse whose 20-million-row sales table is smaller on disk than its properties table."""
    data_dir = write_warehouse(
        str(tmp_path_factory.mktemp("repeated")), bien=map(home, range(100_000))
    )
    sales = pq.read_table(table_path(data_dir, "vente")).take(np.zeros(1_000_000, int))
    pq.write_table(pa.concat_tables([sales] * 20), table_path(data_dir, "vente"))
    return data_dir


def columns_read(scan_line: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan_line.partition("ReadSchema: ")[2]))


@pytest.mark.parametrize("job", CLEANING_JOBS, ids=lambda job: job.__name__)
def test_cleaning_jobs_avoid_shuffles_and_python_udfs(plan, job):
    assert not re.search("Exchange|Python|Arrow", plan(job))


@pytest.mark.parametrize(
    "job",
    [
        preparation.consolidate_deeds,
        delivered_files.load_typed,
        audits.audit_warehouse,
        questions.room_share,
        questions.sales_per_thousand,
        analyses.monthly_price_trend,
        analyses.comparable_sales_value,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_use_only_equi_joins_and_no_python_udfs(plan, job):
    assert not re.search("CartesianProduct|NestedLoop|Python|Arrow", plan(job))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, plan):
    with nothing_is_small(spark):
        plan_text = plan(questions.sales_by_region)
    assert "GreaterThanOrEqual(date_mutation,2020-01-01)" in scan(plan_text, "vente")
    assert columns_read(scan(plan_text, "vente")) == {"id_bien", "date_mutation"}
    assert columns_read(scan(plan_text, "bien")) == {
        "id_bien",
        "id_commune",
        "code_type_local",
    }


def test_large_tables_are_partially_aggregated_and_never_broadcast(spark, plan):
    with nothing_is_small(spark):
        plan_text = plan(questions.top_departments_by_price_m2)
    assert re.search(
        r"HashAggregate\(keys=\[id_bien#\w+\], functions=\[partial_", plan_text
    )
    assert "Broadcast" not in plan_text


@pytest.mark.parametrize(
    "job",
    [questions.top_departments_by_price_m2, joined_sales],
    ids=lambda job: job.__name__,
)
def test_small_file_with_high_row_count_is_not_broadcast(plan, repeated_sales, job):
    text = plan(job, repeated_sales)
    assert not any(
        "Broadcast" in op and "Exchange" in op
        for op in ancestor_operators(text, scan(text, "vente"))
    )


def test_sales_are_aggregated_per_property_regardless_of_input_size(plan):
    assert re.search(
        r"HashAggregate\(keys=\[id_bien#\w+\], functions=\[partial_",
        plan(questions.regional_price_m2),
    )


def test_key_checks_share_one_scan_per_table(plan):
    plan_text = plan(audits.integrity_gate)
    assert columns_read(scan(plan_text, "vente")) == {"id_vente", "id_bien"}
    assert columns_read(scan(plan_text, "bien")) == {
        "id_bien",
        "id_commune",
        "code_type_local",
    }


def test_build_bien_does_not_read_buyer_column(plan):
    assert "nom_acquereur" not in plan(preparation.build_bien)


def explain_and_store(table):
    table.explain()
    return materialise(table)


def test_preparation_shuffles_sales_rows_once(spark, sample_dir, monkeypatch, capsys):
    monkeypatch.setattr(normalise, "materialise", explain_and_store)
    sales = spark.read.parquet(table_path(sample_dir, "raw_mutation"))
    normalise.split_sales(sales, preparation.known_communes(spark, sample_dir))
    plan_text = capsys.readouterr().out
    wide_scan = next(
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "valeur_fonciere" in line
    )
    assert sum("Exchange" in op for op in ancestor_operators(plan_text, wide_scan)) == 1


def test_stream_scans_properties_once_across_micro_batches(
    spark, data, monkeypatch, capsys
):
    for name, records in (("bien", [home(1), home(2)]), ("commune", [("75101",)])):
        write_parquet(table_path(data, name), column_types(name), records)
    for i in range(3):
        write_parquet(
            f"{table_path(data, 'vente')}/{i}.parquet",
            column_types("vente"),
            [sale(i, i)],
        )
    monkeypatch.setattr(sale_streams, "materialise", explain_and_store)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        active = sale_streams.stream_active_communes(
            spark, data, files_per_batch=1, min_sales=2
        )
    assert rows(active, "id_commune", "nombre_ventes") == [("75101", 2)]
    assert columns_read(scan(capsys.readouterr().out, "bien")) == {
        "id_bien",
        "id_commune",
    }
