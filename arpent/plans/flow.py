"""End-to-end pipeline from raw sheets or workbooks to clean files, a validated warehouse and the market report."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from arpent.errors import ChangedInputError
from arpent.model import CONSTRAINTS, TABLES
from arpent.operators import constraints, deliveries
from arpent.operators.report import summarise_results
from arpent.plans import delivered_files, preparation, questions
from arpent.registry import job
from arpent.session import run_concurrently
from arpent.sheets import CENSUS, DIRECTORY, SHEETS
from arpent.sources import catalog, csv_files, scratch, workbooks
from arpent.sources.store import Store
from arpent.sources.tables import input_signature, read_sheet, table_path

log = logging.getLogger(__name__)

STAGES = ("clean", "verification", "warehouse", "report")


@job
def sheets_to_price_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Prepare, verify, publish and analyse the source sheets, and return the top ten departments by price per m2.

    Each stage commits to its own subdirectory of `output_dir`: clean, verification, warehouse and report. A rerun
    with the same directory skips completed stages, and fails if the input files have changed since the first
    run. Verification errors are reported but non-blocking; only the integrity check stops the pipeline.
    """
    prepare = partial(
        preparation.prepare, *(read_sheet(spark, data_dir, sheet) for sheet in SHEETS)
    )
    input_paths = [table_path(data_dir, sheet.name) for sheet in SHEETS]
    report_store = _run_pipeline(
        spark,
        input_paths,
        prepare,
        output_dir or scratch.new_folder(spark, "sheets_to_price_ranking"),
        schema,
    )
    return report_store.read("top_departments_by_price_m2").orderBy(
        desc("prix_moyen_m2"), "code_departement"
    )


@job
def workbooks_to_market_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    directory_workbook: str | None = None,
    census_workbook: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Build a verified warehouse from the sales, directory and census workbooks and run the twelve market queries.

    `data_dir` is a single sales XLSX file or a folder of workbooks. The municipality directory and census are read
    from their own workbooks if given, otherwise from the sheets in `data_dir`. Stages and resume behaviour match
    `sheets_to_price_ranking`. Returns one summary row per query.
    """
    prepare = partial(
        preparation.prepare_uploads, data_dir, directory_workbook, census_workbook
    )
    input_paths = [
        workbooks.locate(spark, data_dir),
        directory_workbook or table_path(data_dir, DIRECTORY.name),
        census_workbook or table_path(data_dir, CENSUS.name),
    ]
    report_store = _run_pipeline(
        spark,
        input_paths,
        prepare,
        output_dir or scratch.new_folder(spark, "workbooks_to_market_report"),
        schema,
    )
    return summarise_results(
        {name: report_store.read(name) for name in report_store.notes["questions"]}
    )


def _run_pipeline(
    spark: SparkSession,
    input_paths: Sequence[str],
    prepare: Callable[[Store], object],
    output_dir: str,
    schema: str | None,
) -> Store:
    """Run the pending stages and return the report store."""
    clean_store, verification_store, warehouse_store, report_store = (
        Store(spark, f"{output_dir}/{stage}") for stage in STAGES
    )
    signature = input_signature(spark, input_paths)
    if clean_store.notes.setdefault("input_signature", signature) != signature:
        raise ChangedInputError(
            f"{output_dir} was begun with other input files; give a new output folder."
        )

    if _is_pending(clean_store):
        prepare(clean_store)
    # Both stages only read the clean files, so they run concurrently. The warehouse still commits after verification.
    tasks_by_store = {
        verification_store: partial(
            delivered_files.verify_clean_files,
            spark,
            clean_store.folder,
            verification_store.folder,
        ),
        warehouse_store: partial(
            _load_warehouse, clean_store.path(csv_files.CSV_ENTRY), warehouse_store
        ),
    }
    run_concurrently(
        spark, [task for store, task in tasks_by_store.items() if _is_pending(store)]
    )
    if not warehouse_store.version:
        warehouse_store.commit(schema=schema or catalog.new_schema_name())
    _publish(warehouse_store, schema or warehouse_store.notes["schema"])
    if _is_pending(report_store):
        questions.market_report(spark, warehouse_store.folder, report_store.folder)
    return Store(spark, report_store.folder)


def _is_pending(store: Store) -> bool:
    if store.version:
        log.info("Skipping %s, which is finished", store.folder)
    return not store.version


def _load_warehouse(csv_dir: str, store: Store) -> None:
    typed_tables = {
        table.name: deliveries.cast_cells(
            csv_files.read_table(store.spark, csv_dir, table), [table]
        ).drop("bad_cells")
        for table in TABLES
    }
    constraints.require_integrity(store.write_all(typed_tables))


def _publish(store: Store, schema: str) -> None:
    """Register the validated tables and their key constraints, unless the catalog already has both.

    Checks the catalog rather than the store metadata because an in-memory catalog is lost when its session ends.
    """
    spark = store.spark
    if not catalog.is_version_published(store, schema) or len(
        catalog.declared_constraints(spark, schema)
    ) < len(CONSTRAINTS):
        catalog.publish(store, schema)
        catalog.record_constraints(spark, schema)
