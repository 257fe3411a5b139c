"""Jobs that transform the source sheets or uploaded workbooks into the seven model tables."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.frames import repartition_if_needed, union_all, with_columns
from arpent.model import BIEN, FACT_TABLES, VENTE, Model
from arpent.operators import constraints, normalise, numbering, profile, sheet_quality
from arpent.registry import job
from arpent.session import run_concurrently
from arpent.sheets import CENSUS, DIRECTORY, SALES, SHEETS, Sheet
from arpent.sources import csv_files, workbooks
from arpent.sources.scratch import materialise
from arpent.sources.store import Store
from arpent.sources.tables import read_sheet

log = logging.getLogger(__name__)


class PreparationResult(NamedTuple):
    """The written model, its sales with source row provenance, and the rejected row count."""

    model: Model
    sales: DataFrame
    rejected_rows: int


@job
def prepare_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise the three source sheets into seven validated CSV tables, excluding the buyer column.

    Writes the `csv` folder and the `rejected_sales` table. Returns one row per output column.
    """
    sheets = [read_sheet(spark, data_dir, sheet) for sheet in SHEETS]
    prepared = prepare(*sheets, Store.for_job(spark, output_dir, "prepare_model"))
    rejected_rows_expr = (
        f"if(table_name IN ('bien', 'vente'), {prepared.rejected_rows}L, NULL)"
    )
    return with_columns(
        profile.profile_completeness(prepared.model), rejected_rows=rejected_rows_expr
    )


@job
def prepare_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    directory_workbook: str | None = None,
    census_workbook: str | None = None,
) -> DataFrame:
    """Run the full preparation pipeline on uploaded XLSX sales files, in upload order.

    The geographic directory and census are read from their own workbooks if provided, otherwise from the
    sheets in `data_dir`. Returns each written sale with its source file and row number.
    """
    store = Store.for_job(spark, output_dir, "prepare_from_workbooks")
    prepared = prepare_uploads(data_dir, directory_workbook, census_workbook, store)
    return prepared.sales.select(
        "id_vente",
        "file_id",
        "src_row",
        "id_commune",
        "code_postal",
        "surface_reelle_bati",
        "code_type_local",
        "date_mutation",
        "valeur_fonciere",
    )


def prepare_uploads(
    data_dir: str,
    directory_workbook: str | None,
    census_workbook: str | None,
    store: Store,
) -> PreparationResult:
    """Run `prepare` on sales workbooks. Fails before any write if the geographic directory or census is invalid."""
    spark = store.spark

    def load_reference_sheet(sheet: Sheet, workbook: str | None) -> DataFrame:
        return (
            workbooks.ingest_one(spark, workbook, sheet)
            if workbook
            else read_sheet(spark, data_dir, sheet)
        )

    uploads = workbooks.find_workbooks(spark, data_dir)
    directory = load_reference_sheet(DIRECTORY, directory_workbook)
    census = load_reference_sheet(CENSUS, census_workbook)
    sales = workbooks.ingest(uploads, SALES, store).rows
    return prepare(sales, directory, census, store, order_by=["file_id", "src_row"])


def prepare(
    sales: DataFrame,
    directory: DataFrame,
    census: DataFrame,
    store: Store,
    order_by: Sequence[str] = ("src_row",),
) -> PreparationResult:
    """Build the model from the three sheets, validate its integrity constraints, then commit it as CSV."""
    spark = store.spark
    builders = (
        normalise.build_region,
        normalise.build_departement,
        normalise.build_commune,
    )
    region, departement, commune = run_concurrently(
        spark, [partial(materialise, build(directory)) for build in builders]
    )
    population, (sales_with_ids, rejected) = run_concurrently(
        spark,
        [
            lambda: materialise(normalise.build_population(census, commune)),
            lambda: normalise.split_sales(sales, commune, order_by),
        ],
    )
    model = {
        "region": region,
        "departement": departement,
        "commune": commune,
        "population_commune": population,
        "type_local": materialise(normalise.build_type_local(sales_with_ids)),
        "bien": sales_with_ids.select(*BIEN.columns),
        "vente": sales_with_ids.select(*VENTE.columns),
    }
    constraints.require_integrity(model)

    csv_tables = model | {
        table.name: sales_with_ids.select(*table.columns, "run")
        for table in FACT_TABLES
    }
    row_counts, *_ = run_concurrently(
        spark,
        [
            profile.row_counts(model, "rows").collect,
            partial(
                csv_files.write_tables,
                csv_tables,
                store.reserve(csv_files.CSV_ENTRY),
                in_key_order=True,
            ),
            partial(_write_rejected, rejected, store),
        ],
    )
    store.commit(rows=dict(row_counts))
    return PreparationResult(model, sales_with_ids, store.notes["rejected_rows"])


@job
def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest XLSX sales files into one table of raw strings, recording each row's source file and row number.

    Writes the tables `raw_mutation` and `raw_mutation_refused`, which lists each rejected file and the reason.
    """
    uploads = workbooks.find_workbooks(spark, data_dir)
    store = Store.for_job(spark, output_dir, "ingest_workbooks")
    ingest_result = workbooks.ingest(uploads, SALES, store)
    store.commit()
    return ingest_result.rows


@job
def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploaded workbooks are unreadable, lack required columns or contain the buyer name column."""
    return workbooks.check_headers(workbooks.find_workbooks(spark, data_dir), SALES)


@job
def build_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the region table from the geographic directory."""
    return normalise.build_region(read_sheet(spark, data_dir, DIRECTORY))


@job
def build_departement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the department table, with each department's region, from the geographic directory."""
    return normalise.build_departement(read_sheet(spark, data_dir, DIRECTORY))


@job
def build_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the municipality table from the geographic directory."""
    return normalise.build_commune(read_sheet(spark, data_dir, DIRECTORY))


@job
def build_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one population row per known municipality from the census."""
    return normalise.build_population(
        read_sheet(spark, data_dir, CENSUS), build_commune(spark, data_dir)
    )


@job
def route_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign IDs to sales that match a known municipality and reject the rest.

    Writes the `rejected_sales` table and records its row count as `rejected_rows`.
    """
    sales = read_sheet(spark, data_dir, SALES)
    commune = known_communes(spark, data_dir)
    accepted = normalise.kept_sales(sales, commune).selectExpr(
        "src_row", "id_commune", "true AS kept"
    )
    store = Store.for_job(spark, output_dir, "route_sales")
    sales_with_ids, rejected = run_concurrently(
        spark,
        [
            partial(numbering.assign_ids, accepted, "id_vente"),
            partial(_write_rejected, normalise.rejected_sales(sales, commune), store),
        ],
    )
    store.commit()
    return union_all(
        [sales_with_ids, rejected.selectExpr("src_row", "id_commune", "false AS kept")]
    )


@job
def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accepted row its shared sale and property ID, so stored rows can be traced to their source."""
    return numbering.assign_ids(
        _read_kept_sales(spark, data_dir).select("src_row", "src_file"), "id_vente"
    )


@job
def build_type_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the property type table from the accepted sales, filling missing labels with defaults."""
    return normalise.build_type_local(
        normalise.clean_sales(_distinct_raw_types(spark, data_dir))
    )


@job
def fill_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted sales by property type code and label, filling missing labels with the code's default."""
    types = normalise.clean_sales(_distinct_raw_types(spark, data_dir)).filter(
        "code_type_local IS NOT NULL"
    )
    labelled = normalise.fill_type_labels(
        types.withColumnRenamed("type_local", "libelle_type_local")
    )
    return labelled.groupBy("code_type_local", "libelle_type_local").agg(
        F.sum("count").alias("nombre_ventes")
    )


@job
def build_bien(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the property table (address, areas, rooms and type) from the accepted sales."""
    return normalise.number_sales(_read_kept_sales(spark, data_dir)).select(
        *BIEN.columns
    )


@job
def build_vente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the sale table (date, transaction type, price and lots) from the accepted sales."""
    return normalise.number_sales(_read_kept_sales(spark, data_dir)).select(
        *VENTE.columns
    )


@job
def recover_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a municipality for each rejected sale by matching on the overseas key format or municipality name."""
    sales = read_sheet(spark, data_dir, SALES, "nom_commune")
    return sheet_quality.propose_communes(sales, build_commune(spark, data_dir))


@job
def consolidate_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by deed, so a price repeated across rows counts once against the deed's total area."""
    accepted = normalise.kept_sales(
        repartition_if_needed(read_sheet(spark, data_dir, SALES), "src_row"),
        build_commune(spark, data_dir),
    )
    return sheet_quality.consolidate_deeds(normalise.number_sales(accepted))


def known_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geographic directory's municipality keys and department codes, materialised for reuse."""
    return materialise(
        build_commune(spark, data_dir).select("id_commune", "code_departement")
    )


def _read_kept_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise.kept_sales(
        read_sheet(spark, data_dir, SALES), build_commune(spark, data_dir)
    )


def _distinct_raw_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted sales by raw type code and label, so each distinct pair is cleaned only once."""
    return (
        _read_kept_sales(spark, data_dir)
        .groupBy("code_type_local", "type_local")
        .count()
    )


def _write_rejected(rejected: DataFrame, store: Store) -> DataFrame:
    rejected = store.write("rejected_sales", rejected)
    store.notes["rejected_rows"] = rejected.count()
    log.info(
        "%d sales of unknown municipalities were set aside",
        store.notes["rejected_rows"],
    )
    return rejected
