"""Jobs that upsert corrections and new reference data editions into the warehouse.

Each job writes the merged table to its output directory, which can then be read as a complete warehouse: other
tables fall back to the data directory. A rerun with the same output directory merges into the previous result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from arpent.model import COMMUNE, POPULATION, VENTE, Table
from arpent.operators import deliveries, merge
from arpent.plans import delivered_files, preparation
from arpent.registry import job
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse, open_for_update


@job
def merge_sale_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_dir: str | None = None,
) -> DataFrame:
    """Upsert valid delivered sales by id, replacing matching stored sales and inserting new ones."""
    warehouse, store = open_for_update(
        spark, data_dir, output_dir, "merge_sale_corrections"
    )
    corrections_df = _read_valid_sales(spark, deliveries_dir or data_dir)
    return _commit(merge.merge_sales(warehouse["vente"], corrections_df), VENTE, store)


@job
def preview_sale_corrections(
    spark: SparkSession, data_dir: str, deliveries_dir: str | None = None
) -> DataFrame:
    """Dry-run the merge of each delivery independently and report how the stored sales would change."""
    return merge.compare_sales(
        Warehouse(spark, data_dir)["vente"],
        _read_valid_sales(spark, deliveries_dir or data_dir),
    )


@job
def merge_directory_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest municipality directory into `commune` and return each row with its property count."""
    warehouse, store = open_for_update(
        spark, data_dir, output_dir, "merge_directory_edition"
    )
    updates_df = preparation.build_commune(spark, data_dir)
    merged_df = _commit(
        merge.merge_directory(warehouse["commune"], updates_df), COMMUNE, store
    )
    property_counts_df = (
        warehouse["bien"].groupBy("id_commune").agg(count("*").alias("biens"))
    )
    return merged_df.join(property_counts_df, "id_commune", "left").fillna(0, ["biens"])


@job
def merge_population_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest census into `population_commune` and report the change for each municipality."""
    warehouse, store = open_for_update(
        spark, data_dir, output_dir, "merge_population_edition"
    )
    updates_df = preparation.build_population(spark, data_dir)
    return _commit(
        merge.merge_census(warehouse["population_commune"], updates_df),
        POPULATION,
        store,
    )


def _read_valid_sales(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    raw_df = delivered_files.read_table_cells(spark, deliveries_dir, VENTE).filter(
        "sound_layout"
    )
    return deliveries.cast_cells(raw_df, [VENTE]).filter(
        f"id_vente IS NOT NULL AND NOT {deliveries.IS_MALFORMED}"
    )


def _commit(merged_df: DataFrame, table: Table, store: Store) -> DataFrame:
    written_df = store.write(table.name, merged_df, columns=table.columns)
    store.commit()
    return written_df
