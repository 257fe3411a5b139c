"""Executor-side workbook ingestion: read the first worksheet of an XLSX file as strings."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from xml.etree import ElementTree

# Exceptions the reader raises for truncated, corrupt or non-XLSX files.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    SyntaxError,
    LookupError,
    ValueError,
    RuntimeError,
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}
# Quoted literals, colours, locales and escaped characters, which must be ignored when detecting date formats.
_FORMAT_DECORATION = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CHUNK_BYTES = 256 * 1024


class FirstSheetReader:
    """Streaming row reader for the first worksheet of a workbook."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        if self._archive.testzip() is not None:
            raise zipfile.BadZipFile("A part of the workbook is damaged")
        workbook_part = self._links("")["officeDocument"]
        workbook = self._parse(workbook_part)
        rels = self._links(workbook_part)
        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self._part = rels[
            {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
        ]
        self._namespace = workbook.tag[: workbook.tag.find("}") + 1]
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        self._date_styles = (
            self._find_date_styles(rels["styles"]) if "styles" in rels else set()
        )
        shared_strings = (
            self._stream(rels["sharedStrings"], "sst")
            if "sharedStrings" in rels
            else ()
        )
        self._shared = [self._string(item) for item in shared_strings]

    def __iter__(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each row's number and its non-empty cells, keyed by column number."""
        row_number = 0
        get_column_number = cache(_column_number)
        for row in self._stream(self._part, "sheetData"):
            row_number = int(row.get("r", row_number + 1))
            column = 0
            cells = {}
            for cell in row.findall(self._namespace + "c"):
                column = (
                    get_column_number(cell.get("r", "").rstrip("0123456789"))
                    or column + 1
                )
                if text := self._text(cell):
                    cells[column] = text
            yield row_number, cells

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._string, cell.findall(self._namespace + "is")))
        value = cell.findtext(self._namespace + "v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared[int(value)]
        # Fall back to the raw value if it can't be parsed as its declared type, e.g. a time without a date.
        with suppress(ValueError, ArithmeticError):
            if cell_type == "n":
                return (
                    self._moment(value)
                    if cell.get("s", "0") in self._date_styles
                    else _format_number(value)
                )
            if cell_type == "d":
                return (
                    datetime.fromisoformat(value)
                    .replace(tzinfo=None)
                    .isoformat(" ", "seconds")
                )
        return str(value == "1") if cell_type == "b" else value

    def _string(self, item: ElementTree.Element) -> str:
        """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
        text = item.findtext(self._namespace + "t", "")
        for run in item.findall(self._namespace + "r"):
            text += run.findtext(self._namespace + "t", "")
        return text

    def _moment(self, value: str) -> str:
        days = float(value)
        # Excel's 1900 date system includes the nonexistent date 29 February 1900.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        try:
            return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
        except OverflowError:
            return _format_number(value)

    def _find_date_styles(self, part: str) -> set[str]:
        styles = self._parse(part)
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_DECORATION.sub(
                "", custom_format.get("formatCode", "")
            )
            is_date[int(custom_format.attrib["numFmtId"])] = bool(
                re.search("[dmyhs]", format_code, re.IGNORECASE)
            )
        format_ids = [
            int(style.get("numFmtId", 0))
            for style in styles.findall("{*}cellXfs/{*}xf")
        ]
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        }

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels = {}
        for rel in self._parse(posixpath.join(folder, "_rels", name + ".rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = (
                target
            )
        return rels

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, container_tag: str) -> Iterator[ElementTree.Element]:
        """Parse a part incrementally, yielding the container's children and then removing them from the tree."""
        builder = ElementTree.TreeBuilder()
        root = builder.start("part", {})
        parser = ElementTree.XMLParser(target=builder)
        children = []
        with self._archive.open(part) as source:
            while chunk := source.read(_CHUNK_BYTES):
                parser.feed(chunk)
                children = next(root.iter(self._namespace + container_tag), [])
                # The last child may continue in the next chunk.
                yield from children[:-1]
                del children[:-1]
        parser.close()
        yield from children


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_number(value: str) -> str:
    """Format a number in its shortest decimal form, with no fractional part for integers."""
    if value.isdigit():
        return str(int(value))
    return format(Decimal(repr(float(value) + 0.0)).normalize(), "f")
