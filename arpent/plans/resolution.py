"""Entity resolution jobs for obsolete municipality keys, duplicate properties and street name variants."""

from pyspark.sql import DataFrame, SparkSession

from arpent.operators import cleaning, identity, normalise, streets
from arpent.registry import job
from arpent.sheets import DIRECTORY, SALES, SUCCESSOR_CELL
from arpent.sources.scratch import materialise
from arpent.sources.tables import Warehouse, open_for_update, read_sheet


@job
def resolve_commune_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map merged and renumbered municipalities to their current key, so sales with old keys can be regrouped."""
    successors = materialise(
        normalise.commune_successors(
            read_sheet(spark, data_dir, DIRECTORY, SUCCESSOR_CELL)
        )
    )
    sales = cleaning.compose_commune_key(
        read_sheet(spark, data_dir, SALES), "code_departement", "code_commune"
    )
    return identity.resolve_successors(successors, sales)


@job
def recover_orphan_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a municipality for properties with an unmatched key, which all geographic aggregates exclude."""
    warehouse = Warehouse(spark, data_dir)
    return identity.propose_commune_keys(warehouse["bien"], warehouse["commune"])


@job
def resolve_same_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group property IDs that refer to the same dwelling, since preparation does not deduplicate them."""
    return identity.group_same_properties(Warehouse(spark, data_dir)["bien"])


@job
def standardise_street_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dominance: int = 3,
) -> DataFrame:
    """Map misspelt and annotated street names to a canonical spelling within each municipality.

    Corrections can be wrong, so they are only applied if `output_dir` is set. That folder then contains the
    `street_names` mapping and can be read as a warehouse whose properties use the canonical spellings.
    """
    if output_dir is None:
        return streets.build_standard_names(
            Warehouse(spark, data_dir)["bien"], dominance
        )
    warehouse, store = open_for_update(
        spark, data_dir, output_dir, "standardise_street_names"
    )
    name_mapping = store.write(
        "street_names", streets.build_standard_names(warehouse["bien"], dominance)
    )
    store.write("bien", streets.apply_standard_names(warehouse["bien"], name_mapping))
    store.commit()
    return name_mapping
