"""Test reading and validating delivered files. The invalid files are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from arpent.errors import MissingInputError, VerificationError
from arpent.functions.records import BYTE_ORDER_MARK
from arpent.operators.verification import ERROR_KINDS
from arpent.plans import delivered_files
from arpent.sources.store import Store
from tests.support import make_delivery, header, rows, write_deliveries


def write_file(path: Path, lines: list[str], line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def report_lines(store: Store, name: str) -> list[str]:
    part_files = sorted(Path(store.path(name).removeprefix("file:")).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8-sig").splitlines()
    ]


MESSY_REGION_LINES = [
    f'{BYTE_ORDER_MARK}"nom_region"; code_region ;nom_region',
    '"Baie; ""Sud""\nHaute";06;x',
    " NA ;;x",
    "seule",
    'a\\;"";x;surplus',
]
MESSY_REGION_CELLS = [
    (2, "06", 'Baie; "Sud"\nHaute', False),
    (3, None, " NA ", False),
    (4, None, "seule", True),
    (5, None, "a\\", True),
]


def test_each_file_is_parsed_with_its_own_header(spark, data):
    write_deliveries(
        data,
        {
            1: {"region.csv": [*MESSY_REGION_LINES, ""]},
            2: {"region.csv": [None, "11;Capitale"]},
        },
    )
    expected = [
        *((1, *cells) for cells in MESSY_REGION_CELLS),
        (2, 2, None, None, True),
    ]
    assert rows(delivered_files.read_clean_csv(spark, data, "region")) == expected


def test_delivery_directories_and_part_files_use_same_parsing_rules(spark, tmp_path):
    data = tmp_path / "livraisons reçues"
    write_file(data / "7" / "region.csv", MESSY_REGION_LINES)
    write_file(data / "8" / "region.csv", MESSY_REGION_LINES, line_end="\r\n")
    write_file(data / "9" / "region.csv" / "part-0.csv", MESSY_REGION_LINES[:3])
    write_file(
        data / "9" / "region.csv" / "part-1.csv",
        MESSY_REGION_LINES[:1] + MESSY_REGION_LINES[3:],
    )
    expected = [
        (delivery_id, *cells)
        for delivery_id in (7, 8, 9)
        for cells in MESSY_REGION_CELLS
    ]
    assert rows(delivered_files.read_clean_csv(spark, str(data), "region")) == expected


def test_part_files_with_different_headers_fail_layout_check(spark, data):
    write_file(
        Path(data, "region.csv", "part-0.csv"), [header("region"), "11;Capitale"]
    )
    write_file(
        Path(data, "region.csv", "part-1.csv"), ["nom_region;code_region", "Côte;93"]
    )
    assert (1, "region", "wrong_columns", None) in rows(
        delivered_files.check_layout(spark, data)
    )


def test_directory_without_deliveries_raises(spark, data):
    with pytest.raises(MissingInputError):
        delivered_files.check_layout(spark, data)


def test_load_typed_counts_cast_failures(spark, data):
    sales = [
        header("vente") + ";numero_voie",
        " +07 ;nan;;2020-02-29; NA ;1.005e3;-1;x",
        "1.0;x;1;29/02/2020;None;1,5;1;x",
    ]
    assert rows(
        delivered_files.load_typed(
            spark, write_deliveries(data, {1: {"vente.csv": sales}})
        )
    ) == [
        (1, 2, 7, None, None, date(2020, 2, 29), "NA", Decimal(1005), -1, 0),
        (1, 3, None, None, 1, None, None, None, 1, 4),
    ]


def test_check_layout_reports_missing_files_and_header_mismatches(spark, data):
    files = make_delivery(
        region=None,
        departement=["code_region;nom_departement;code_departement"],
        commune=[None, "75101;75;101;Haut-Pré"],
        type_local=["code_type_local;libelle_type_local;code_type_local"],
    )
    layouts = rows(
        delivered_files.check_layout(
            spark, write_deliveries(data, {1: files, 2: {"notes.txt": ["x"]}})
        )
    )
    assert {
        table: problem
        for delivery_id, table, problem, _ in layouts
        if delivery_id == 1 and problem
    } == {
        "region": "missing_file",
        "departement": "wrong_order",
        "commune": "wrong_columns",
        "type_local": "wrong_columns",
    }
    assert [problem for delivery_id, _, problem, _ in layouts if delivery_id == 2] == [
        "missing_file"
    ] * 7


def test_counts_all_records_with_duplicate_keys(spark, data):
    regions = [
        header("region"),
        *(f"{key};x" for key in ("a", "a ", " a", "a", "b", "", " ", "01", "1")),
    ]
    files = {
        "region.csv": regions,
        "bien.csv": [header("bien")],
        "vente.csv": ["id_bien", "1", "1"],
    }
    write_deliveries(data, {1: files, 2: {"region.csv": [header("region"), "b;x"]}})
    assert rows(delivered_files.check_duplicated_rows(spark, data)) == [
        (1, "bien", 0, 0, "OK"),
        (1, "region", 2, 6, "FAIL"),
        (2, "region", 0, 0, "OK"),
    ]


def test_verification_detects_each_error_without_false_positives(spark, data):
    valid_files = make_delivery()
    cases = [
        (valid_files, {}),
        (make_delivery(region=None), {"missing_files": 1}),
        (
            make_delivery(
                commune=["cle;code_departement;code_commune;nom_commune", "1;75;101;x"]
            ),
            {"bad_layouts": 1},
        ),
        (
            make_delivery(region=[None, "11;Capitale"]),
            {"bad_layouts": 1, "bad_volumes": 1},
        ),
        (make_delivery(region=[header("region"), "11;a", " 11;b"]), {"bad_keys": 1}),
        (
            make_delivery(departement=[header("departement"), "13;Sud;"]),
            {"bad_relations": 2},
        ),
        (
            make_delivery(region=[header("region") + ";Acquereur;ACQU", "11;a;b;c"]),
            {"bad_layouts": 1, "sensitive": 1},
        ),
        (
            make_delivery(
                vente=[*valid_files["vente.csv"], "12;10;1;2020-02-30;Vente;1;0"]
            ),
            {"bad_dates": 1},
        ),
        (make_delivery(vente=valid_files["vente.csv"][:2]), {"bad_dates": 1}),
        (
            make_delivery(bien=[*valid_files["bien.csv"], "12;75101;;;;;;;;; 1"]),
            {"bad_types": 1},
        ),
        (make_delivery(ids=[]), {"bad_dates": 1, "bad_types": 1}),
    ]
    write_deliveries(
        data, {delivery_id: files for delivery_id, (files, _) in enumerate(cases)}
    )
    assert rows(delivered_files.verify_clean_files(spark, data)) == [
        (
            delivery_id,
            *(errors.get(kind, 0) for kind in ERROR_KINDS),
            "ÉCHEC" if errors else "VALIDÉ",
        )
        for delivery_id, (_, errors) in enumerate(cases)
    ]


def test_strict_verification_writes_reports_before_raising(spark, data, out):
    files = make_delivery(population_commune=None)
    for name, lines in files.items():
        write_file(Path(data, name), lines)
    row_counts = {
        name.removesuffix(".csv"): len(lines) - 1 for name, lines in files.items()
    }
    with pytest.raises(VerificationError, match="2 errors"):
        delivered_files.verify_clean_files(
            spark, data, out, row_counts | {"vente": 5}, strict=True
        )

    store = Store(spark, out)
    status_line, *lines = report_lines(store, "report")
    assert status_line == "Delivery 1: ÉCHEC"
    assert lines[6:9] == [
        "  vente: 2 rows, 5 expected",
        "  bad_volumes: vente.csv has 2 records, 5 announced",
        "  missing_files: population_commune.csv is missing",
    ]
    assert len(lines[9:]) == 6 and "  passed: no orphan found" in lines[9:]
    count_lines = report_lines(store, "row_counts")
    assert count_lines[0] == "delivery_id;table_name;csv_rows;expected_rows;status"
    assert {"1;bien;2;2;OK", "1;population_commune;0;;FAIL", "1;vente;2;5;FAIL"} < set(
        count_lines
    )
