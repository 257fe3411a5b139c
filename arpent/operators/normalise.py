"""Normalise the three source sheets into the seven model tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct

from arpent.frames import aliased_exprs, with_columns
from arpent.functions import dates, numbers, text
from arpent.model import (
    AREA,
    BIEN,
    COMMUNE,
    PRICE,
    TYPE_LABELS,
    UNKNOWN_TYPE_LABEL,
    VENTE,
)
from arpent.operators import cleaning
from arpent.operators.joins import lookup_join
from arpent.operators.numbering import assign_ids, sort_and_number
from arpent.sheets import PROVENANCE_COLUMNS, SALES, SUCCESSOR_CELL
from arpent.sources.scratch import materialise

# Sales sheet columns, grouped by how they are parsed.
TEXT_CELLS = ("nature_mutation", "btq", "type_de_voie", "voie", "type_local")
CODE_CELLS = {
    "code_departement": text.DEPARTMENT_WIDTH,
    "code_commune": text.LOCAL_CODE_WIDTH,
    "code_postal": text.POSTCODE_WIDTH,
}
INTEGER_CELLS = (
    "no_disposition",
    "no_voie",
    "nombre_de_lots",
    "code_type_local",
    "nombre_pieces_principales",
)
DECIMAL_CELLS = {
    "valeur_fonciere": PRICE,
    "surface_carrez_du_1er_lot": AREA,
    "surface_reelle_bati": AREA,
}
DATE_CELLS = ("date_mutation",)

CONVERSIONS = {
    **{column: numbers.to_integer(column) for column in INTEGER_CELLS},
    **{
        column: numbers.to_decimal(column, decimal_type)
        for column, decimal_type in DECIMAL_CELLS.items()
    },
    **{column: dates.to_date(column) for column in DATE_CELLS},
}
CELL_RULES = {
    **{column: text.clean_text(column) for column in TEXT_CELLS},
    **{column: text.pad_code(column, width) for column, width in CODE_CELLS.items()},
    **CONVERSIONS,
}

# Source-to-model column renames for the sales sheet.
_MODEL_NAMES = {
    "no_disposition": "numero_disposition",
    "no_voie": "numero_voie",
    "type_de_voie": "type_voie",
    "surface_carrez_du_1er_lot": "surface_carrez",
    "nombre_de_lots": "nombre_lots",
}

# Identifies a file split by its part file number and start offset, both zero-padded.
_STORED_RUN = (
    "concat(lpad(substr(substring_index(_metadata.file_name, '-', 2), 6), 8, '0'),"
    " lpad(string(_metadata.file_block_start), 14, '0'))"
)

_REGION_CODE = text.pad_code("reg_code", text.REGION_WIDTH)
_DEPARTMENT_CODE = text.pad_code("dep_code", text.DEPARTMENT_WIDTH)


class SalesSplit(NamedTuple):
    """The numbered and rejected rows of a sales sheet, as returned by `number_sales` and `rejected_sales`."""

    numbered: DataFrame
    rejected: DataFrame


def first_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by non-null key, keeping the whole row with the smallest `src_row`, null values included.

    Uses an aggregate rather than a window, so that skewed keys are reduced before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in (key, "src_row")]
    first_row = min_by(struct(*value_columns), "src_row").alias("first")
    return (
        rows.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(first_row)
        .select(key, "first.*")
    )


def build_region(directory: DataFrame) -> DataFrame:
    """Build one row per region code, taking the name from its first directory row."""
    regions = directory.select(
        "src_row", *aliased_exprs(code_region=_REGION_CODE, nom_region="reg_nom")
    )
    return first_row_per_key(regions, "code_region")


def build_departement(directory: DataFrame) -> DataFrame:
    """Build one row per department code, taking the name and region from its first directory row."""
    columns = aliased_exprs(
        code_departement=_DEPARTMENT_CODE,
        nom_departement="dep_nom",
        code_region=_REGION_CODE,
    )
    return first_row_per_key(directory.select("src_row", *columns), "code_departement")


def build_commune(directory: DataFrame) -> DataFrame:
    """Build one row per municipality key, taking the department from the directory rather than the key prefix."""
    keyed = cleaning.split_commune_key(directory, "com_code")
    communes = with_columns(
        keyed, code_departement=_DEPARTMENT_CODE, nom_commune="com_nom"
    )
    return first_row_per_key(communes.select("src_row", *COMMUNE.columns), "id_commune")


def commune_successors(directory: DataFrame) -> DataFrame:
    """Map each municipality key to the `successor` that replaced it, or null if it is still current."""
    key = text.pad_code("com_code", text.COMMUNE_KEY_WIDTH)
    successor = text.pad_code(SUCCESSOR_CELL, text.COMMUNE_KEY_WIDTH)
    links = directory.select(
        "src_row", *aliased_exprs(id_commune=key, successor=successor)
    )
    return with_columns(
        first_row_per_key(links, "id_commune"),
        successor="nullif(successor, id_commune)",
    )


def build_population(census: DataFrame, commune: DataFrame) -> DataFrame:
    """Return the first census row of each known municipality. Source totals are never recomputed."""
    populations = census.select(
        "src_row",
        *aliased_exprs(
            id_commune=text.build_commune_key("coddep", "codcom"),
            population_municipale=numbers.to_integer("pmun"),
            population_comptee_a_part=numbers.to_integer("pcap"),
            population_totale=numbers.to_integer("ptot"),
        ),
    )
    return first_row_per_key(_filter_known_communes(populations, commune), "id_commune")


def route_sales(sales: DataFrame, commune: DataFrame) -> DataFrame:
    """Add `id_commune` and a `kept` flag, true when that key exists in the built `commune` table."""
    known_communes = commune.select("id_commune", lit(True).alias("kept"))
    routed = lookup_join(
        _with_commune_key(sales), known_communes, ["id_commune"], "left"
    )
    return with_columns(
        routed, id_commune="nullif(id_commune, '')", kept="kept IS NOT NULL"
    )


def kept_sales(sales: DataFrame, commune: DataFrame) -> DataFrame:
    """Add `id_commune` and filter to known municipalities. No other column affects the filter."""
    return _filter_known_communes(_with_commune_key(sales), commune)


def rejected_sales(sales: DataFrame, commune: DataFrame) -> DataFrame:
    """Return the raw, non-blank rows of unknown municipalities, without the buyer or other extra columns."""
    rejected = route_sales(cleaning.drop_blank_rows(sales), commune).filter("NOT kept")
    return cleaning.select_allowed_columns(
        rejected, [*_provenance_columns(sales), "id_commune", *SALES.cells]
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Clean, cast and rename the available sales columns to match the model schema. No rows are dropped."""
    rules = {
        column: CELL_RULES[column] for column in sales.columns if column in CELL_RULES
    }
    return with_columns(sales, **rules).withColumnsRenamed(_MODEL_NAMES)


def number_sales(kept: DataFrame) -> DataFrame:
    """Clean the accepted rows and assign sequential ids from 1 in source order.

    Each row yields one sale and one property with the same id; properties are never deduplicated. The result
    has the provenance columns, the `bien` and `vente` columns, and the type label.
    """
    return _to_model_rows(assign_ids(kept, "position"))


def split_sales(
    sales: DataFrame,
    commune: DataFrame,
    order_by: Sequence[str] = ("src_row",),
    last_id: int = 0,
) -> SalesSplit:
    """Split sales into numbered and rejected rows, materialising both in a single pass over the sheet's data.

    Ids start after `last_id` and follow the integer expressions in `order_by`. Rows are shuffled once into that
    order. Each numbered row gets a `run` identifying the file split that holds its id range; runs sort in id order.
    """
    routed = route_sales(
        with_columns(sales, blank=cleaning.is_blank_row(sales)), commune
    )
    numbered = with_columns(
        sort_and_number(routed, sales.count(), "position", order_by, counted="kept"),
        position=f"position + {last_id:d}",
        rejected_cells=f"if(kept OR blank, NULL, array({', '.join(SALES.cells)}))",
    )
    staged = materialise(_to_model_rows(numbered, "kept", "rejected_cells"))
    raw_exprs = {
        column: f"rejected_cells[{index}]" for index, column in enumerate(SALES.cells)
    }
    return SalesSplit(
        with_columns(staged, run=_STORED_RUN)
        .filter("kept")
        .drop("kept", "rejected_cells"),
        staged.filter("rejected_cells IS NOT NULL").select(
            *_provenance_columns(sales), "id_commune", *aliased_exprs(**raw_exprs)
        ),
    )


def build_type_local(cleaned_sales: DataFrame) -> DataFrame:
    """Build one row per type code, keeping its lexicographically greatest label (e.g. 'Maison' over 'MAISON')."""
    # max() on strings needs a sort, so first reduce the sales to their few distinct labels.
    labels = cleaned_sales.select("code_type_local", "type_local").distinct()
    types = labels.groupBy("code_type_local").agg(
        F.max("type_local").alias("libelle_type_local")
    )
    return fill_type_labels(types.filter("code_type_local IS NOT NULL"))


def fill_type_labels(rows: DataFrame) -> DataFrame:
    """Fill null `libelle_type_local` values with the default label for the type code."""
    when_clauses = " ".join(
        f"WHEN {code} THEN {text.literal(label)}" for code, label in TYPE_LABELS.items()
    )
    default_label = f"CASE code_type_local {when_clauses} ELSE {text.literal(UNKNOWN_TYPE_LABEL)} END"
    return with_columns(
        rows, libelle_type_local=f"coalesce(libelle_type_local, {default_label})"
    )


def _to_model_rows(counted: DataFrame, *extra_columns: str) -> DataFrame:
    cleaned = clean_sales(
        with_columns(counted, id_vente="position", id_bien="position")
    )
    model_columns = dict.fromkeys(BIEN.columns + VENTE.columns)
    return cleaned.select(
        *_provenance_columns(counted), *model_columns, "type_local", *extra_columns
    )


def _provenance_columns(sheet: DataFrame) -> list[str]:
    return [name for name in PROVENANCE_COLUMNS if name in sheet.columns]


def _with_commune_key(sales: DataFrame) -> DataFrame:
    return with_columns(
        sales, id_commune=text.build_commune_key("code_departement", "code_commune")
    )


def _filter_known_communes(rows: DataFrame, commune: DataFrame) -> DataFrame:
    return lookup_join(rows, commune.select("id_commune"), ["id_commune"])
