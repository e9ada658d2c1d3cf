"""Parser for .xlsx cell values. Runs on the executors; see `workbooks.scan_workbooks`."""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

ROW_SCHEMA = pa.schema(
    [
        ("ruta", pa.string()),
        ("hoja", pa.string()),
        ("sheet_no", pa.int32()),
        ("fila", pa.int32()),
        ("celdas", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)

_ROWS_PER_BATCH = 5_000
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ParseError,
    zlib.error,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

# Built-in ECMA-376 number format IDs for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def decode(
    batches: Iterator[pa.RecordBatch], sheet: str | int | None = None
) -> Iterator[pa.RecordBatch]:
    """Parse (`ruta`, `content`) into sheet rows. A corrupt file yields a final `error` row."""
    rows = (
        row
        for batch in batches
        for path, content in zip(batch["ruta"], batch["content"])
        for row in _iter_file_rows(path.as_py(), content.as_py(), sheet)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=ROW_SCHEMA)


def _iter_file_rows(
    path: str, content: bytes, sheet: str | int | None
) -> Iterator[tuple]:
    try:
        workbook = _Workbook(content)
        for sheet_number, (sheet_name, member) in enumerate(workbook.sheets, start=1):
            if sheet in (None, sheet_name, sheet_number):
                for row_number, cells in workbook.rows(member):
                    yield path, sheet_name, sheet_number, row_number, cells, None
    except _CORRUPT_FILE_ERRORS as error:
        yield path, None, None, None, None, f"{type(error).__name__}: {error}"


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        root = self._tree("xl/workbook.xml")
        self._namespace = root.tag.removesuffix("workbook")
        self._plain = self._namespace + "t"
        members_by_rel_id = {
            rel.get("Id"): posixpath.join("xl", rel.get("Target", "")).lstrip("/")
            for rel in self._tree("xl/_rels/workbook.xml.rels")
        }
        self.sheets = [
            (sheet.get("name"), members_by_rel_id[rel_id])
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        ]
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true") for p in root.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._strings, self._date_styles = [], set()
        if "xl/sharedStrings.xml" in self._archive.namelist():
            self._strings = list(
                map(self._text, self._stream("xl/sharedStrings.xml", "si"))
            )
        if "xl/styles.xml" in self._archive.namelist():
            self._date_styles = _date_styles(self._tree("xl/styles.xml"))

    def rows(self, member: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and trimmed cells of each non-empty row.

        Blank cells become None, and trailing blanks are omitted.
        """
        row_number = 0
        for row in self._stream(member, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, column_number = [], 0
            for cell in row:
                column_number = _column_number(cell.get("r", "")) or column_number + 1
                if text := self._value(cell).strip(" \t\r\n"):
                    cells += [None] * (column_number - 1 - len(cells)) + [text]
            if cells:
                yield row_number, cells

    def _value(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return self._text(cell[-1]) if len(cell) else ""
        value = cell.findtext(self._namespace + "v")
        if not value:
            return ""
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "FALSE" if value == "0" else "TRUE"
        if cell_type == "d":
            return _format_iso_datetime(datetime.fromisoformat(value))
        if cell_type != "n":
            return value
        if cell.get("s") in self._date_styles and 0 <= float(value) < 2_900_000:
            return _format_iso_datetime(
                self._epoch + timedelta(seconds=round(float(value) * 86_400))
            )
        return (
            value
            if value.isdigit()
            else format(Decimal(repr(float(value))).normalize(), "f")
        )

    def _text(self, element: Element) -> str:
        """Extract the text of a plain or rich-text string, excluding phonetic hints."""
        text = element.findtext(self._plain) or "".join(
            run.findtext(self._plain, "")
            for run in element.findall(self._namespace + "r")
        )
        if "_x" not in text:
            return text
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _tree(self, member: str) -> Element:
        return fromstring(self._archive.read(member))

    def _stream(self, member: str, tag: str) -> Iterator[Element]:
        tag = self._namespace + tag
        with self._archive.open(member) as source:
            for _, element in iterparse(source):
                if element.tag == tag:
                    yield element
                    element.clear()


def _date_styles(styles: Element) -> set[str]:
    date_format_ids = _DATE_FORMAT_IDS | {
        int(custom_format.attrib["numFmtId"])
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dmyhs]",
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")),
            re.I,
        )
    }
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if format_id in date_format_ids
    }


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_iso_datetime(timestamp: datetime) -> str:
    return (
        timestamp.replace(tzinfo=None)
        .isoformat(" ", "seconds")
        .removesuffix(" 00:00:00")
    )
