"""Helpers that serialize cell grids as XLSX and CSV files."""

from __future__ import annotations

import csv
import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Style 1 is a built-in date format, 2 a custom date format, and 3 a custom number format with date-like literals.
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="0.00&quot; usd&quot;;[Red]\\d0"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


class RawCell(str):
    """What follows a cell's address in the sheet's XML, such as ``t="e"><v>#N/A</v>``."""


def _links(targets: list[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return (
        f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'
    )


def build_xlsx(from_1904: bool = False, **sheets: list[list]) -> bytes:
    """Build a workbook with one sheet per keyword. Cells may be None, text, numbers, booleans, datetimes or `RawCell`."""
    shared_strings = []

    def build_cell_xml(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f't="s"><v>{len(shared_strings) - 1}</v>'
        if isinstance(value, datetime):
            epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
            return f's="1"><v>{(value - epoch).total_seconds() / 86_400}</v>'
        return (
            f't="b"><v>{int(value)}</v>'
            if isinstance(value, bool)
            else f"><v>{value}</v>"
        )

    def build_row_xml(row_number: int, row: list) -> str:
        non_null_cells = (
            (chr(ord("A") + column), value)
            for column, value in enumerate(row)
            if value is not None
        )
        cells_xml = "".join(
            f'<c r="{letter}{row_number}" {build_cell_xml(value)}</c>'
            for letter, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>' if cells_xml else ""

    parts, targets, sheets_xml = {}, [], ""
    for index, (name, grid) in enumerate(sheets.items()):
        rows_xml = "".join(
            build_row_xml(row_number, row)
            for row_number, row in enumerate(grid, start=1)
        )
        parts[f"xl/worksheets/sheet{index}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        targets.append(("worksheet", f"worksheets/sheet{index}.xml"))
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="rId{index}"/>'
        )
    parts |= {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _links(
            [*targets, ("styles", "styles.xml"), ("sharedStrings", "/xl/text.xml")]
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/text.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def corrupt_lzma_members(workbook: bytes) -> bytes:
    """Recompress the workbook with LZMA, then deliberately corrupt its members for testing."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook)) as source, zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_LZMA
    ) as archive:
        for name in source.namelist():
            archive.writestr(name, source.read(name))
    return buffer.getvalue().replace(b"\x05\x00\x5d", b"\x05\x00\xff")


def build_csv(grid: list[list], **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(row or [""] for row in grid)
    return buffer.getvalue().encode()
