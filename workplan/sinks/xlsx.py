"""A minimal XLSX codec for one timesheet sheet, standard library only.

``SheetWriter`` writes rows of values with per-cell styles and merged
ranges; ``read_sheet`` decodes a workbook's active sheet into typed cells
(``kind, text, number, ts``), recognising dates by number format and both
date epochs.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterable
from math import isfinite
from xml.sax.saxutils import escape

# Cell fills of the timesheet: header, weekend header, then load classes.
FILL_HEADER = "D9EAF7"
FILL_WEEKEND_HEADER = "FADADD"
FILL_NORMAL = "E2F0CB"
FILL_WARNING = "F7DC6F"
FILL_OVER = "FF6666"

# Style ids (cellXfs positions) written into styles.xml below.
STYLE_PLAIN, STYLE_HEADER, STYLE_WEEKEND_HEADER, STYLE_LABEL, STYLE_NORMAL, STYLE_WARNING, STYLE_OVER = range(7)
CLASS_STYLE = {"normal": STYLE_NORMAL, "warning": STYLE_WARNING, "over": STYLE_OVER}

_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<bookViews><workbookView activeTab="0"/></bookViews>'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
    "</Relationships>"
)


def _fill(rgb: str) -> str:
    return f'<fill><patternFill patternType="solid"><fgColor rgb="FF{rgb}"/><bgColor indexed="64"/></patternFill></fill>'


def _styles() -> str:
    thin = '<border><left style="thin"/><right style="thin"/><top style="thin"/><bottom style="thin"/><diagonal/></border>'
    center = '<alignment horizontal="center" vertical="center"/>'
    xf = '<xf numFmtId="0" fontId="0" fillId="{f}" borderId="{b}" xfId="0" applyFill="{af}" applyBorder="{ab}" applyAlignment="1">' + center + "</xf>"
    xfs = [(0, 0), (2, 1), (3, 1), (0, 1), (4, 0), (5, 0), (6, 0)]
    return (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="7"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
        + "".join(_fill(c) for c in (FILL_HEADER, FILL_WEEKEND_HEADER, FILL_NORMAL, FILL_WARNING, FILL_OVER))
        + "</fills>"
        '<borders count="2"><border><left/><right/><top/><bottom/><diagonal/></border>' + thin + "</borders>"
        '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
        f'<cellXfs count="{len(xfs)}">'
        + "".join(xf.format(f=f, b=b, af=int(f > 0), ab=int(b > 0)) for f, b in xfs)
        + "</cellXfs></styleSheet>"
    )


def column_letter(n: int) -> str:
    """1 -> A, 27 -> AA."""
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, value, style: int) -> str:
    if isinstance(value, float) and isfinite(value):
        return f'<c r="{ref}" s="{style}"><v>{value!r}</v></c>'
    if value is None:
        return f'<c r="{ref}" s="{style}"/>'
    if isinstance(value, bool):
        return f'<c r="{ref}" s="{style}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}" s="{style}"/>' if isinstance(value, float) else f'<c r="{ref}" s="{style}"><v>{value}</v></c>'
    text = _ILLEGAL_XML.sub("", str(value))
    space = ' xml:space="preserve"' if text != text.strip() else ""
    return f'<c r="{ref}" s="{style}" t="inlineStr"><is><t{space}>{escape(text)}</t></is></c>'


class SheetWriter:
    """Writes a one-sheet workbook into an open stream, row by row, so a sheet's size doesn't matter."""

    def __init__(self, stream) -> None:
        self.zip, self.rows = zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED), 0
        self.letters: list[str] = []  # of the columns met so far
        for name, content in (("[Content_Types].xml", _CONTENT_TYPES), ("_rels/.rels", _ROOT_RELS), ("xl/workbook.xml", _WORKBOOK),
                              ("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS), ("xl/styles.xml", _styles())):
            self.zip.writestr(name, content)
        self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self._write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')

    def _write(self, text: str) -> None:
        self.sheet.write(text.encode())

    def add(self, first: list[tuple], others: Iterable[tuple] = ()) -> None:
        """The next row: ``(value, style)`` of its first cells, then ``(column, value, style)`` of others further right.

        Values are str, int, float or None.
        """
        self.rows += 1
        placed = [(c, v, s) for c, (v, s) in enumerate(first, start=1)]
        placed += others
        while len(self.letters) < placed[-1][0]:
            self.letters.append(column_letter(len(self.letters) + 1))
        cells = "".join(_cell(f"{self.letters[c - 1]}{self.rows}", v, s) for c, v, s in placed)
        self._write(f'<row r="{self.rows}">{cells}</row>')

    def close(self, merges: Iterable[str] = ()) -> None:
        """Ends the sheet with its merged ranges, such as ``A2:A4``."""
        self._write("</sheetData>")
        opened = False
        for merge in merges:
            self._write(("" if opened else "<mergeCells>") + f'<mergeCell ref="{merge}"/>')
            opened = True
        self._write(("</mergeCells>" if opened else "") + "</worksheet>")
        self.sheet.close()
        self.zip.close()


# ---------------------------------------------------------------- reading

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RNS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PNS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dmyhs]", code)) and "general" not in code


def read_sheet(data: bytes):
    """The active sheet as ``[(row_idx, [cell, ...]), ...]``; a cell is a dict
    with ``kind, text, number, ts`` and element ``i`` is column ``i + 1``."""
    import xml.etree.ElementTree as ET

    z = zipfile.ZipFile(io.BytesIO(data))
    names = set(z.namelist())
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    date1904 = any(p.get("date1904") in ("1", "true") for p in wb.iter(f"{_NS}workbookPr"))
    active = 0
    for view in wb.iter(f"{_NS}workbookView"):
        active = int(view.get("activeTab", "0"))
    sheets = list(wb.iter(f"{_NS}sheet"))
    rid = sheets[min(active, len(sheets) - 1)].get(f"{_RNS}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PNS}Relationship") if r.get("Id") == rid)
    sheet_path = target.lstrip("/") if target.startswith("/") else "xl/" + target

    shared = []
    if "xl/sharedStrings.xml" in names:
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_NS}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{_NS}t")))
    date_styles = set()
    if "xl/styles.xml" in names:
        st = ET.fromstring(z.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in st.iter(f"{_NS}numFmt")}
        xfs = st.find(f"{_NS}cellXfs")
        for i, xf in enumerate(xfs if xfs is not None else []):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                date_styles.add(i)
    epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)

    out = []
    for row in ET.fromstring(z.read(sheet_path)).iter(f"{_NS}row"):
        cells = {}
        for c in row.iter(f"{_NS}c"):
            col = _col_number(_REF.match(c.get("r")).group(1))
            t = c.get("t", "n")
            v = c.find(f"{_NS}v")
            raw = v.text if v is not None else None
            cell = {"kind": "blank", "text": None, "number": None, "ts": None}
            if t == "inlineStr":
                node = c.find(f"{_NS}is")
                s = "".join(x.text or "" for x in node.iter(f"{_NS}t")) if node is not None else ""
                cell = {"kind": "text", "text": s, "number": None, "ts": None}
            elif raw is None:
                pass
            elif t == "s":
                cell = {"kind": "text", "text": shared[int(raw)], "number": None, "ts": None}
            elif t == "str":
                cell = {"kind": "text", "text": raw, "number": None, "ts": None}
            elif t == "b":
                cell = {"kind": "bool", "text": "true" if raw == "1" else "false", "number": None, "ts": None}
            elif t == "e":
                cell = {"kind": "error", "text": raw, "number": None, "ts": None}
            else:
                x = float(raw)
                if int(c.get("s", "0")) in date_styles:
                    cell = {"kind": "date", "text": None, "number": None, "ts": epoch + dt.timedelta(days=x)}
                else:
                    cell = {"kind": "number", "text": None, "number": x, "ts": None}
            cells[col] = cell
        if not cells:
            continue
        width = max(cells)
        blank = {"kind": "blank", "text": None, "number": None, "ts": None}
        out.append((int(row.get("r")), [cells.get(i, blank) for i in range(1, width + 1)]))
    return out
