"""Decoding one sheet of an xlsx file (ECMA-376) inside a task."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from string import ascii_uppercase, digits
from xml.etree.ElementTree import Element, fromstring, iterparse

MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

# The built-in number formats that show a date or a time.
_DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(45, 48)])
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_DATE_FORMAT_LETTER = re.compile("[dmyhsDMYHS]")

_LAST_SECOND = datetime.max.replace(microsecond=0)

# A cell is its kind and its text. A row is the texts and the kinds of its cells, with None for an empty one.
Cell = tuple[str, str]
Row = tuple[list[str | None], list[str | None]]


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _extract_text(item: Element) -> str:
    """The text of a string item: its runs joined, without phonetic hints."""
    pieces = (
        child if _local_name(child.tag) != "r" else child.find("{*}t") for child in item
    )
    return "".join(
        piece.text or ""
        for piece in pieces
        if piece is not None and _local_name(piece.tag) == "t"
    )


def _parse_column_index(letters: str) -> int:
    """``'A'`` is column 0, ``'AA'`` column 26."""
    number = 0
    for letter in letters.upper():
        number = 26 * number + ascii_uppercase.index(letter) + 1
    return number - 1


class Workbook:
    """An opened xlsx file. Opening or reading a damaged one may raise almost any exception."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main = self._links("").get("officeDocument", "xl/workbook.xml")
        book = self._small_part(main)
        links = self._links(main)
        self.sheets = {
            sheet.attrib["name"]: links.get(
                {_local_name(key): value for key, value in sheet.items()}["id"]
            )
            for sheet in book.iterfind("{*}sheets/{*}sheet")
        }
        if not self.sheets:
            raise ValueError("Not a workbook")
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in book.iterfind("{*}workbookPr")
        )
        self._date_styles = self._find_date_styles(
            self._small_part(links.get("styles", "xl/styles.xml"))
        )
        strings = links.get("sharedStrings", "xl/sharedStrings.xml")
        self._strings = (
            list(map(_extract_text, self._elements(strings, "si")))
            if strings in self._archive.namelist()
            else []
        )

    def _small_part(self, part: str) -> Element:
        """A whole part as a tree, which is empty if the file lacks the part."""
        return (
            fromstring(self._archive.read(part))
            if part in self._archive.namelist()
            else Element("absent")
        )

    def _elements(self, part: str, tag: str) -> Iterator[Element]:
        """Stream the elements with one tag out of a part of any size, emptying each after use."""
        with self._archive.open(part) as stream:
            for _, element in iterparse(stream):
                if element.tag.endswith(tag) and _local_name(element.tag) == tag:
                    yield element
                    element.clear()

    def _links(self, part: str) -> dict[str, str]:
        """The parts that a part points to, under both the id and the type of each link."""
        folder, name = posixpath.split(part)
        links = {}
        for link in self._small_part(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, link.attrib["Target"])
            ).lstrip("/")
            links[link.attrib["Id"]] = links[
                posixpath.basename(link.get("Type", ""))
            ] = target
        return links

    @staticmethod
    def _find_date_styles(styles: Element) -> set[int]:
        shows_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERAL.sub("", custom.get("formatCode", ""))
            shows_date[int(custom.attrib["numFmtId"])] = (
                _DATE_FORMAT_LETTER.search(code) is not None
            )
        formats = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            index
            for index, format_id in enumerate(formats)
            if shows_date.get(format_id)
        }

    def _date(self, serial: float) -> Cell | None:
        # The 1900 system counts a 29 February 1900 that never was, so its first 59 days lie one day later.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return "date", (
                epoch + timedelta(seconds=(serial * 86_400 + 0.5) // 1)
            ).isoformat(" ")
        except OverflowError:
            return None

    def _value(self, cell: Element) -> Cell | None:
        stored_as, content = cell.get("t", "n"), ""
        for child in cell:
            match _local_name(child.tag):
                case "v":
                    content = child.text or ""
                case "is":
                    content = _extract_text(child)
        if stored_as == "s" and content:
            content = self._strings[int(content)]
        if not content or stored_as == "e":
            return None
        if stored_as == "b":
            return "boolean", str(content.strip() in ("1", "true"))
        if stored_as == "d":
            moment = min(
                datetime.fromisoformat(content).replace(tzinfo=None), _LAST_SECOND
            ) + timedelta(seconds=0.5)
            return "date", moment.isoformat(" ", "seconds")
        if stored_as != "n":
            return "text", content
        return (
            self._date(float(content))
            if int(cell.get("s", 0)) in self._date_styles
            else ("number", content)
        )

    def rows(self, sheet_name: str) -> dict[int, Row]:
        """The rows that hold a value, by their position from 0."""
        rows, row = {}, -1
        for element in self._elements(self.sheets[sheet_name], "row"):
            row = int(element.get("r", row + 2)) - 1
            column = -1
            for cell in element:
                if address := cell.get("r"):
                    letters = address.rstrip(digits)
                    row = int(address[len(letters) :]) - 1
                    column = _parse_column_index(letters)
                else:
                    column += 1
                if not (0 <= row < MAX_ROWS and 0 <= column < MAX_COLUMNS):
                    raise ValueError("Cell outside the grid")
                if value := self._value(cell):
                    texts, kinds = rows.setdefault(row, ([], []))
                    gap = [None] * (column + 1 - len(texts))
                    texts += gap
                    kinds += gap
                    kinds[column], texts[column] = value
        return rows


def sheet_rows(content: bytes | None, sheet_name: str | None) -> Iterator[tuple]:
    """(position, texts, kinds, problem) for the rows of a sheet that hold a value, and the first of each gap between.

    One blank row is enough for a load to reject the sheet, so a stray cell far down does not cost a million.
    Without a name the first sheet is read. There is always a row 0, to carry the problem of an unusable file.
    """
    rows, problem = {}, None
    try:
        workbook = Workbook(content or b"")
        name = next(iter(workbook.sheets), None) if sheet_name is None else sheet_name
        if name in workbook.sheets:
            rows = workbook.rows(name)
        else:
            problem = "missing_sheet"
    except MemoryError:
        raise
    except Exception:
        # Each decompressor and parser has errors of its own, and none of them may stop the other files.
        problem = "unreadable"
    for row_pos in sorted({0, *rows, *(row + 1 for row in sorted({0, *rows})[:-1])}):
        yield row_pos, *rows.get(row_pos, ([], [])), problem
