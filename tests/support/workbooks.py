"""Helpers for building small test workbooks, and a reference reader for validating the production reader."""

import io
import re
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from typing import NamedTuple
from xml.dom import minidom
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from dealhouse.schemas import (
    EXTRACT_SCHEMA,
    EXTRACT_COLUMNS,
    MONEY,
    NUMBER_COLUMNS,
    TIMESTAMP_NTZ,
    LONG,
)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(NamedTuple):
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def build_workbook(
    rows: Sequence[Sequence],
    *,
    inline: bool = False,
    from_1904: bool = False,
    addresses: bool = True,
    cut: int = 0,
) -> bytes:
    """Build an XLSX workbook with ``rows`` in its first worksheet, which is stored second in the archive.

    ``cut`` is the number of characters to truncate from the end of that worksheet's XML.
    """
    shared_strings = []

    def render_cell(value: object, col_index: int, row_number: int) -> str:
        if value is None:
            return "" if addresses else "<c/>"
        if isinstance(value, str):
            shared_strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
            shared_string_cell = RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
            value = (
                RawCell("inlineStr", f"<is>{shared_strings[-1]}</is>")
                if inline
                else shared_string_cell
            )
        elif not isinstance(value, RawCell):
            value = RawCell("n", f"<v>{value}</v>")
        col_letters = ("" if col_index < 26 else chr(64 + col_index // 26)) + chr(
            65 + col_index % 26
        )
        address = f'r="{col_letters}{row_number}"' if addresses else ""
        return f'<c {address} t="{value.kind}">{value.xml}</c>'

    def render_relationships(**targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{path}"/>'
            for rel_id, (rel_type, path) in targets.items()
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'

    xml_rows = (
        f'<row r="{row_number}">{"".join(render_cell(value, i, row_number) for i, value in enumerate(row))}</row>'
        for row_number, row in enumerate(rows, start=1)
    )
    sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    parts = {
        "_rels/.rels": render_relationships(rId1=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets><sheet name="Deals" sheetId="2" r:id="rId2"/>'
        '<sheet name="Notes" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            rId1=("worksheet", "worksheets/sheet1.xml"),
            rId2=("worksheet", "/xl/worksheets/sheet2.xml"),
            rId3=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{text}</si>" for text in shared_strings)}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": sheet_xml[: len(sheet_xml) - cut],
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    """Write files under ``folder`` and return its path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_archive(data_dir: str) -> tuple[list[tuple], list[dict]]:
    """Return validation results and staging rows for the sample workbooks, independently of the production reader."""
    validation_results, staging_rows = [], []
    for file in pq.read_table(f"{data_dir}/deal_workbooks.parquet").to_pylist():
        path = file["file_path"]
        name_match = re.fullmatch(r"(?:.*/)?deals_(\d{4}-\d\d-\d\d)\.xlsx", path)
        file_ts = name_match and _parse_timestamp(name_match[1])
        if not file_ts:
            validation_results.append((path, None, "bad_name", None, None))
            continue
        if not zipfile.is_zipfile(io.BytesIO(file["content"])):
            validation_results.append((path, file_ts.date(), "unreadable", None, None))
            continue
        header, rows, epoch = _read_cells(file["content"])
        missing_columns = ",".join(
            name for name in EXTRACT_COLUMNS if name not in header
        )
        has_non_numeric = any(
            isinstance(row.get(name), str) for row in rows for name in NUMBER_COLUMNS
        )
        status = (
            "bad_number"
            if has_non_numeric
            else "empty" if not rows else "incomplete" if missing_columns else "ok"
        )
        validation_results.append(
            (path, file_ts.date(), status, len(rows), missing_columns)
        )
        for row_number, row in enumerate([] if has_non_numeric else rows, start=1):
            values = {
                field.name: _cast_cell(row.get(field.name), field.dataType, epoch)
                for field in EXTRACT_SCHEMA
            }
            staging_rows.append(
                {
                    "file_path": path,
                    **values,
                    "staging_raw_id": row_number,
                    "ingestion_date": file_ts.date(),
                }
            )
    return validation_results, staging_rows


def _read_cells(content: bytes) -> tuple[list[str], list[dict], datetime]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    def parse_cell(cell: minidom.Element) -> str | Decimal:
        cell_type = cell.getAttribute("t")
        raw = get_text(cell, "v")
        return (
            shared_strings[int(raw)]
            if cell_type == "s"
            else Decimal(raw) if raw and not cell_type else get_text(cell, "t")
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    header, *rows = (
        {
            re.sub(r"\d", "", cell.getAttribute("r")): parse_cell(cell)
            for cell in row.childNodes
            if parse_cell(cell) != ""
        }
        for row in find_elements(
            "xl/"
            + targets[
                find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
            ],
            "row",
        )
    )
    from_1904 = (
        find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    return (
        [name.lower() for name in header.values()],
        [
            {header[column].lower(): cell for column, cell in row.items()}
            for row in rows
            if row
        ],
        datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30),
    )


def _cast_cell(
    cell: str | Decimal | None, data_type: object, epoch: datetime
) -> object:
    if not isinstance(cell, Decimal):
        return _parse_timestamp(cell) if cell and data_type == TIMESTAMP_NTZ else cell
    if data_type == TIMESTAMP_NTZ:
        return epoch + timedelta(seconds=round(float(cell) * 86_400))
    if data_type == MONEY:
        return cell.quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert cell == int(cell)
    return int(cell) if data_type == LONG else str(int(cell))


def _parse_timestamp(text: str) -> datetime | None:
    for date_format in ("%Y-%m-%d", "%m/%d/%Y"):
        for time_format in ("", " %H:%M:%S", "T%H:%M:%S"):
            try:
                return datetime.strptime(text.strip(" "), date_format + time_format)
            except ValueError:
                continue
    return None
