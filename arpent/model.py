"""Schema of the seven tables in the property model, including column limits, primary keys and foreign keys.

    region <- departement <- commune <- bien <- vente
                                ^        |
                 population_commune      +-> type_local

Checks, loaders, DDL and exports are all derived from these declarations.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

Model = Mapping[str, DataFrame]

TEXT = "string"
INTEGER = "bigint"
DATE = "date"
AREA = "decimal(10,2)"
PRICE = "decimal(14,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. `limit` is the maximum string length in code points, or the maximum integer value."""

    name: str
    type: str
    limit: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A table schema. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True)
class Constraint:
    """A primary key, or a foreign key if `parent` is set. `subject` is its label in audit reports."""

    name: str
    subject: str
    table: Table
    parent: Table | None = None

    @property
    def owner(self) -> Table:
        """The referenced table for a foreign key, or the table itself for a primary key."""
        return self.parent or self.table

    @property
    def column(self) -> str:
        return self.owner.key

    @property
    def field(self) -> Field:
        return self.table.field(self.column)

    @property
    def kind(self) -> str:
        return "FOREIGN KEY" if self.parent else "PRIMARY KEY"


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date


REGION = Table(
    "region",
    (
        Field("code_region", TEXT, 2, required=True),
        Field("nom_region", TEXT, 100, required=True),
    ),
)
DEPARTEMENT = Table(
    "departement",
    (
        Field("code_departement", TEXT, 3, required=True),
        Field("nom_departement", TEXT, 100, required=True),
        Field("code_region", TEXT, 2, required=True),
    ),
)
COMMUNE = Table(
    "commune",
    (
        Field("id_commune", TEXT, 6, required=True),
        Field("code_departement", TEXT, 3, required=True),
        Field("code_commune", TEXT, 3, required=True),
        Field("nom_commune", TEXT, 150, required=True),
    ),
)
POPULATION = Table(
    "population_commune",
    (
        Field("id_commune", TEXT, 6, required=True),
        Field("population_municipale", INTEGER),
        Field("population_comptee_a_part", INTEGER),
        Field("population_totale", INTEGER),
    ),
)
TYPE_LOCAL = Table(
    "type_local",
    (
        Field("code_type_local", INTEGER, 65_535, required=True),
        Field("libelle_type_local", TEXT, 100, required=True),
    ),
)
BIEN = Table(
    "bien",
    (
        Field("id_bien", INTEGER, required=True),
        Field("id_commune", TEXT, 6, required=True),
        Field("numero_voie", INTEGER),
        Field("btq", TEXT, 10),
        Field("type_voie", TEXT, 30),
        Field("voie", TEXT, 150),
        Field("code_postal", TEXT, 5),
        Field("surface_carrez", AREA),
        Field("surface_reelle_bati", AREA),
        Field("nombre_pieces_principales", INTEGER, 65_535),
        Field("code_type_local", INTEGER, 65_535),
    ),
)
VENTE = Table(
    "vente",
    (
        Field("id_vente", INTEGER, required=True),
        Field("id_bien", INTEGER, required=True),
        Field("numero_disposition", INTEGER, 4_294_967_295),
        Field("date_mutation", DATE, required=True),
        Field("nature_mutation", TEXT, 80, required=True),
        Field("valeur_fonciere", PRICE),
        Field("nombre_lots", INTEGER, 4_294_967_295),
    ),
)

# In load order: every parent comes before its children.
TABLES = (REGION, DEPARTEMENT, COMMUNE, POPULATION, TYPE_LOCAL, BIEN, VENTE)
TABLES_BY_NAME = {table.name: table for table in TABLES}
# Fact tables grow with sales volume. The others are geography and property type dimensions.
FACT_TABLES = (BIEN, VENTE)

PRIMARY_KEYS = tuple(
    Constraint(f"pk_{table.name}", table.name, table) for table in TABLES
)
RELATIONS = (
    Constraint("fk_departement_region", "departement_sans_region", DEPARTEMENT, REGION),
    Constraint(
        "fk_commune_departement", "commune_sans_departement", COMMUNE, DEPARTEMENT
    ),
    Constraint("fk_population_commune", "population_sans_commune", POPULATION, COMMUNE),
    Constraint("fk_bien_commune", "bien_sans_commune", BIEN, COMMUNE),
    Constraint("fk_bien_type_local", "bien_sans_type_local", BIEN, TYPE_LOCAL),
    Constraint("fk_vente_bien", "vente_sans_bien", VENTE, BIEN),
)
CONSTRAINTS = PRIMARY_KEYS + RELATIONS

# Property type codes and the default labels used when the sales data has none.
HOUSE = 1
APARTMENT = 2
TYPE_LABELS = {
    HOUSE: "Maison",
    APARTMENT: "Appartement",
    3: "Dépendance",
    4: "Local industriel et commercial ou assimilé",
}
UNKNOWN_TYPE_LABEL = "Non renseigné"

# Default expectations for the checks, taken from the data release for the first half of 2020.
EXPECTED_ROWS = {
    "region": 19,
    "departement": 109,
    "commune": 38_916,
    "population_commune": 34_991,
    "type_local": 2,
    "bien": 34_169,
    "vente": 34_169,
}
EXPECTED_PERIOD = Period(date(2020, 1, 2), date(2020, 6, 30))
EXPECTED_TYPES = (HOUSE, APARTMENT)


def get_distinct_fields(tables: Iterable[Table]) -> list[Field]:
    """Return the fields of `tables`, deduplicated by name. A given name has the same type in every table."""
    return list(
        {field.name: field for table in tables for field in table.fields}.values()
    )


def get_child_tables(parent: Table) -> list[Table]:
    """Return the tables that reference `parent`. Each foreign key column is named after the parent's primary key."""
    return [relation.table for relation in RELATIONS if relation.parent == parent]


def get_parent_tables(child: Table) -> list[Table]:
    """Return the tables that `child` references."""
    return [relation.parent for relation in RELATIONS if relation.table == child]


def get_dependency_levels() -> list[list[Table]]:
    """Return the tables in load order, grouped into levels that depend only on earlier levels."""

    def get_depth(table: Table) -> int:
        return max(
            (get_depth(parent) + 1 for parent in get_parent_tables(table)), default=0
        )

    return [
        list(tables) for _, tables in groupby(sorted(TABLES, key=get_depth), get_depth)
    ]
