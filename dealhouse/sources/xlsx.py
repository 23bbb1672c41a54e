"""Parser for the first worksheet of an .xlsx workbook. Runs inside Spark tasks, one file at a time."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

Cell = str | Decimal

_NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?")
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_SECONDS_PER_DAY = 86_400


class FirstWorksheet:
    """The first worksheet of an .xlsx file in tab order, regardless of its path in the archive."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._related_parts("")["officeDocument"]
        workbook = ElementTree.fromstring(self._archive.read(workbook_part))
        parts = self._related_parts(workbook_part)
        self._namespace = workbook.tag.removesuffix("workbook")
        sheet = workbook.find("{*}sheets/{*}sheet")
        self._sheet_part = next(
            parts[value] for name, value in sheet.items() if name.endswith("}id")
        )
        properties = workbook.find("{*}workbookPr")
        self._counts_from_1904 = properties is not None and properties.get(
            "date1904"
        ) in ("1", "true")
        string_items = (
            self._elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._shared_strings = [self._text(item) for item in string_items]

    def rows(self) -> Iterator[dict[int, Cell]]:
        """Yield each stored row as a dict keyed by column number, omitting empty and error cells."""
        for row in self._elements(self._sheet_part, "row"):
            values, column = {}, 0
            for cell in row.findall(self._namespace + "c"):
                address = cell.get("r")
                column = _column_number(address) if address else column + 1
                value = self._value(cell)
                if value != "":
                    values[column] = value
            yield values

    def time_text(self, serial: Decimal) -> str | None:
        """Format an Excel serial date as ISO 8601, rounded to the nearest second. Return None if it is invalid."""
        seconds = int((serial * _SECONDS_PER_DAY).to_integral_value(ROUND_HALF_UP))
        day = seconds // _SECONDS_PER_DAY
        if self._counts_from_1904:
            epoch, is_valid = datetime(1904, 1, 1), day >= 0
        else:
            # Excel's 1900 date system treats 1900 as a leap year, so day 60 is the nonexistent 29 February.
            epoch = datetime(1899, 12, 30 if day > 60 else 31)
            is_valid = day >= 1 and day != 60
        if not is_valid or day > (datetime.max - epoch).days:
            return None
        return (epoch + timedelta(seconds=seconds)).isoformat()

    def _value(self, cell: ElementTree.Element) -> Cell:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self._namespace + "is")))
        raw_value = cell.findtext(self._namespace + "v")
        if not raw_value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self._shared_strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        return (
            Decimal(raw_value)
            if cell_type == "n" and _NUMBER.fullmatch(raw_value)
            else raw_value
        )

    def _text(self, item: ElementTree.Element) -> str:
        """Concatenate a string item's plain text and rich-text runs, excluding phonetic runs."""
        runs = (item, *item.findall(self._namespace + "r"))
        text = "".join(run.findtext(self._namespace + "t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _elements(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        """Stream a part's elements with the given tag name, clearing each after use to free memory."""
        tag = self._namespace + name
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _related_parts(self, part: str) -> dict[str, str]:
        """Return the archive paths of a part's relationship targets, keyed by both relationship ID and type."""
        directory, name = posixpath.split(part)
        paths = {}
        for rel in ElementTree.fromstring(
            self._archive.read(posixpath.join(directory, "_rels", name + ".rels"))
        ):
            path = posixpath.normpath(
                posixpath.join(directory, rel.get("Target"))
            ).lstrip("/")
            paths[rel.get("Id")] = paths[posixpath.basename(rel.get("Type"))] = path
        return paths


def number_text(number: Decimal) -> str:
    """Format a number without scientific notation, omitting the fractional part for integers."""
    return (
        str(int(number))
        if number == number.to_integral_value()
        else format(number, "f")
    )


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
