"""Tests for workbook ingestion. All input files, including the corrupt ones, are synthetic."""

import io
import zipfile
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow.parquet as pq
import pytest

from arpent.errors import ChangedInputError, MissingColumnsError, MissingInputError
from arpent.model import BIEN, INTEGER, POPULATION, TEXT
from arpent.plans import flow, preparation
from arpent.sheets import BUYER_HEADER, CENSUS, DIRECTORY, SALES
from arpent.sources import csv_files
from arpent.sources.store import Store
from arpent.sources.tables import table_path
from arpent.sources.workbooks import NULL_MARKERS
from arpent.sources.xlsx import FirstSheetReader
from tests.support import (
    BUYER,
    DIRECTORY_ROWS,
    contains_text,
    raw_sale,
    rows,
    stopped_at_commit,
    write_parquet,
    write_sheets,
)

RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
HEADERS = {**SALES.headers, "nom_acquereur": BUYER_HEADER}


def build_xlsx(
    sheet_rows: str, shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX file whose first sheet is not sheet1.xml. Styles 1 and 2 are date formats; 3 and 4 are not."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    formats = '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode=\'[Red]0 "m²"\'/>'
    styles = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 4, 165)
    )
    sheets = '<sheet name="Sales" r:id="r1"/><sheet name="Notes" r:id="r0"/>'
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("styles", "s.xml"),
            ("sharedStrings", "t.xml"),
        ),
        "xl/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{sheet_rows}</sheetData></worksheet>",
        "xl/s.xml": f"<styleSheet {MAIN_XMLNS}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
        "xl/t.xml": f"<sst {MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(*sheet_rows, tail: str = "") -> bytes:
    def build_cell(text: str | None) -> str:
        return (
            f'<c t="inlineStr"><is><t>{escape(text, {"\r": "&#13;"})}</t></is></c>'
            if text
            else "<c/>"
        )

    return build_xlsx(
        "".join(f"<row>{''.join(map(build_cell, row))}</row>" for row in sheet_rows)
        + tail
    )


def sales_workbook(*sales: dict, headers: dict = HEADERS, tail: str = "") -> bytes:
    return workbook(
        headers.values(),
        *([sale.get(column) for column in headers] for sale in sales),
        tail=tail,
    )


def write_workbooks(data_dir: str, *contents: bytes) -> str:
    records = [
        (file_id, f"{file_id}.xlsx", content)
        for file_id, content in enumerate(contents, 1)
    ]
    schema = {"file_id": INTEGER, "file_name": TEXT, "file_bytes": "binary"}
    write_parquet(table_path(data_dir, "workbook"), schema, records)
    return data_dir


@pytest.mark.parametrize(
    ("cell", "wanted"),
    [
        ('t="s"><v>0</v>', " padded "),
        ('t="s"><v>1</v>', "two runs"),
        ('t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is>', "inline"),
        ('t="str"><f>A1</f><v>stored</v>', "stored"),
        ("><f>1+1</f><v>2</v>", "2"),
        ('s="3"><v>165000.0</v>', "165000"),
        ('s="4"><v>45.200000000000003</v>', "45.2"),
        ("><v>1E-7</v>", "0.0000001"),
        ("><v>-1.5E3</v>", "-1500"),
        ('s="1"><v>43832</v>', "2020-01-02 00:00:00"),
        ('s="2"><v>43832.604166666664</v>', "2020-01-02 14:30:00"),
        ('s="1"><v>99999999</v>', "99999999"),
        ('t="d"><v>2020-01-02</v>', "2020-01-02 00:00:00"),
        ('t="d"><v>10:30:00</v>', "10:30:00"),
        ('s="1"><v>NaN</v>', "NaN"),
        ("><v>12 m2</v>", "12 m2"),
        ('t="b"><v>1</v>', "True"),
        ('t="e"><v>#DIV/0!</v>', None),
        ('s="1">', None),
    ],
)
def test_parses_cell_types(cell, wanted):
    shared_strings = "<si><t> padded </t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    content = build_xlsx(f'<row r="7"><c r="AB7" {cell}</c></row>', shared_strings)
    assert list(FirstSheetReader(content)) == [(7, {28: wanted} if wanted else {})]


def test_supports_1904_date_system():
    content = build_xlsx(
        '<row><c s="1"><v>1</v></c></row>', properties='<workbookPr date1904="1"/>'
    )
    assert list(FirstSheetReader(content)) == [(1, {1: "1904-01-02 00:00:00"})]


def test_invalid_workbooks_are_rejected_with_reason(spark, data, out):
    valid = sales_workbook(raw_sale(0))
    misspelt = sales_workbook(
        raw_sale(0), headers={**SALES.headers, "voie": "voie", "btq": "B/T/Q "}
    )
    write_workbooks(
        data,
        valid,
        valid[:-30],
        misspelt,
        sales_workbook(),
        sales_workbook(raw_sale(0), tail="<row>"),
        workbook(),
    )

    assert rows(preparation.check_required_columns(spark, data)) == [
        (1, "ok", None, True),
        (2, "unreadable", None, None),
        (3, "missing_columns", "B/T/Q, Voie", False),
        (4, "ok", None, True),
        (5, "unreadable", None, None),
        (6, "missing_columns", ", ".join(sorted(SALES.headers.values())), False),
    ]
    assert rows(
        preparation.ingest_workbooks(spark, data, out), "file_id", "src_row"
    ) == [(1, 2)]
    rejected_df = Store(spark, out).read("raw_mutation_refused")
    assert [name for name, _ in rows(rejected_df, "file_name", "outcome")] == [
        "2.xlsx",
        "3.xlsx",
        "5.xlsx",
        "6.xlsx",
    ]
    assert not contains_text(out, BUYER)


def test_ingestion_skips_all_null_rows_and_uses_first_duplicate_header(spark, data):
    headers = {**HEADERS, "second_street": HEADERS["voie"]}
    sales = [
        {"voie": "A", "second_street": "B"},
        {},
        {"voie": "NA"},
        {"nom_acquereur": BUYER},
        {"voie": " NA"},
    ]
    ingested_df = preparation.ingest_workbooks(
        spark, write_workbooks(data, sales_workbook(*sales, headers=headers))
    )
    assert rows(ingested_df, "src_row", "voie") == [(2, "A"), (5, None), (6, " NA")]


def test_dirty_sales_round_trip_through_workbooks(spark, sample_dir, data):
    sales = pq.read_table(table_path(sample_dir, SALES.name)).to_pylist()
    layouts = [HEADERS, dict(reversed(HEADERS.items())), dict(sorted(HEADERS.items()))]
    write_workbooks(
        data,
        *(
            sales_workbook(*sales[index::3], headers=headers)
            for index, headers in enumerate(layouts)
        ),
    )

    def normalize_nulls(sale: dict, columns) -> list:
        return [
            None if sale[column] in NULL_MARKERS else sale[column] or None
            for column in columns
        ]

    assert rows(preparation.ingest_workbooks(spark, data)) == [
        (index + 1, row_number, *normalize_nulls(sale, SALES.cells))
        for index in range(3)
        for row_number, sale in enumerate(sales[index::3], 2)
        if any(normalize_nulls(sale, HEADERS))
    ]


def test_prepares_tables_from_sales_directory_and_census_workbooks(
    spark, data, out, tmp_path
):
    Path(data, "b sales.xlsx").write_bytes(
        sales_workbook(raw_sale(0, code_departement="75", code_commune="101"))
    )
    Path(data, "a.xlsx").write_bytes(
        sales_workbook(raw_sale(0), raw_sale(0, code_commune="999"), raw_sale(0))
    )
    directory_file = tmp_path / "directory.xlsx"
    census_file = tmp_path / "census.xlsx"
    directory_file.write_bytes(
        workbook(DIRECTORY.headers.values(), *(row[1:] for row in DIRECTORY_ROWS))
    )
    census_file.write_bytes(
        workbook(CENSUS.headers.values(), ["6", "88", "9 990", "10", "10000.0"])
    )

    sales_df = preparation.prepare_from_workbooks(
        spark, data, out, str(directory_file), str(census_file)
    )
    assert [row[:4] for row in rows(sales_df)] == [
        (1, 1, 2, "06088"),
        (2, 1, 4, "06088"),
        (3, 2, 2, "75101"),
    ]
    store = Store(spark, out)
    assert rows(store.read("rejected_sales"), "file_id", "src_row") == [(1, 3)]
    assert csv_files.read_table(spark, store.path("csv"), BIEN).count() == 3
    assert rows(csv_files.read_table(spark, store.path("csv"), POPULATION)) == [
        ("06088", "9990", "10", "10000")
    ]
    assert not contains_text(out, BUYER)


def test_market_report_pipeline_resumes_after_failure_and_rejects_changed_input(
    spark, data, out
):
    sales_file, directory_file, census_file = (
        Path(data, f"{name}.xlsx") for name in ("sales", "directory", "census")
    )
    sales_file.write_bytes(
        sales_workbook(raw_sale(0), raw_sale(0), raw_sale(0, code_commune="999"))
    )
    directory_file.write_bytes(
        workbook(DIRECTORY.headers.values(), *(row[1:] for row in DIRECTORY_ROWS))
    )
    census_file.write_bytes(
        workbook(CENSUS.headers.values(), ["6", "88", "20000", "0", "20000"])
    )
    args = spark, str(sales_file), out, str(directory_file), str(census_file)

    with stopped_at_commit(2):
        flow.workbooks_to_market_report(*args)
    report_rows = rows(
        flow.workbooks_to_market_report(*args), "question", "query_name", "headline"
    )
    assert (report_rows[0], report_rows[11]) == (
        (1, "sales_count", 2),
        (12, "sales_per_thousand", Decimal("0.10")),
    )
    assert [Store(spark, f"{out}/{stage}").version for stage in flow.STAGES] == [
        1,
        1,
        1,
        1,
    ]

    sales_file.write_bytes(sales_workbook(raw_sale(0)))
    with pytest.raises(ChangedInputError):
        flow.workbooks_to_market_report(*args)


def test_scan_with_enough_partitions_is_decoded_without_shuffle(spark, data, capsys):
    files_df = spark.range(spark.sparkContext.defaultParallelism)
    files_df.selectExpr("id file_id", "'' file_name", "X'00' file_bytes").write.parquet(
        table_path(data, "workbook")
    )
    preparation.check_required_columns(spark, data).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_directory_workbook_with_missing_columns_raises(spark, data, out, tmp_path):
    directory_file = tmp_path / "directory.xlsx"
    directory_file.write_bytes(
        workbook(["reg_code", "dep_code", "dep_nom", "com_code"])
    )
    with pytest.raises(MissingColumnsError, match="com_nom, reg_nom"):
        preparation.prepare_from_workbooks(
            spark, write_workbooks(write_sheets(data)), out, str(directory_file)
        )
    assert not Path(out).exists()


def test_input_dir_without_workbooks_raises(spark, data):
    with pytest.raises(MissingInputError):
        preparation.ingest_workbooks(spark, data)
