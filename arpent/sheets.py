"""Definitions of the three source sheets: required workbook headers and the column names they map to."""

from dataclasses import dataclass

# Metadata columns that identify a row's source. All other sheet columns hold workbook cell values.
PROVENANCE_COLUMNS = ("file_id", "src_row", "src_file", "received_at")

BUYER_HEADER = "Nom de l'acquereur"
BUYER_CELL = "nom_acquereur"
# Optional geographic directory column with the successor key of a merged or renumbered municipality.
SUCCESSOR_CELL = "com_code_suivant"


@dataclass(frozen=True)
class Sheet:
    """A source sheet definition. `headers` maps each required column name to its workbook header."""

    name: str
    headers: dict[str, str]

    @property
    def cells(self) -> list[str]:
        return list(self.headers)


SALES = Sheet(
    "raw_mutation",
    {
        "no_disposition": "No disposition",
        "date_mutation": "Date mutation",
        "nature_mutation": "Nature mutation",
        "valeur_fonciere": "Valeur fonciere",
        "no_voie": "No voie",
        "btq": "B/T/Q",
        "type_de_voie": "Type de voie",
        "voie": "Voie",
        "code_postal": "Code postal",
        "code_departement": "Code departement",
        "code_commune": "Code commune",
        "surface_carrez_du_1er_lot": "Surface Carrez du 1er lot",
        "nombre_de_lots": "Nombre de lots",
        "code_type_local": "Code type local",
        "type_local": "Type local",
        "surface_reelle_bati": "Surface reelle bati",
        "nombre_pieces_principales": "Nombre pieces principales",
    },
)
DIRECTORY = Sheet(
    "raw_geographie",
    {
        name: name
        for name in (
            "reg_code",
            "reg_nom",
            "dep_code",
            "dep_nom",
            "com_code",
            "com_nom",
        )
    },
)
CENSUS = Sheet(
    "raw_population",
    {
        "coddep": "CODDEP",
        "codcom": "CODCOM",
        "pmun": "PMUN",
        "pcap": "PCAP",
        "ptot": "PTOT",
    },
)
SHEETS = (SALES, DIRECTORY, CENSUS)
