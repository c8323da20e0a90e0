"""Decoding one .xlsx workbook into rows of text cells.

A workbook is a zip of XML parts: the workbook part names the sheets, shared
strings hold most text, styles say which numbers are dates, and each sheet
part lists its rows and cells. Cells are rendered as text the way a data
frame library prints them: numbers as plain decimals, dates as
'yyyy-MM-dd HH:mm:ss', errors as their code ('#DIV/0!'), booleans as
'TRUE'/'FALSE'. Skipped cells are None.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

# Day zero of the 1900 date system, as spreadsheet programs count it, and of the 1904 system that a workbook may choose.
_EPOCH = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)

_COLUMN = re.compile(r"^([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _COLUMN.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _is_date_format(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in plain for ch in "dmy")


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in archive.namelist():
        return set()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): _is_date_format(f.get("formatCode", ""))
        for f in root.iter(f"{_MAIN}numFmt")
    }
    styles = set()
    xfs = root.find(f"{_MAIN}cellXfs")
    for i, xf in enumerate([] if xfs is None else xfs.findall(f"{_MAIN}xf")):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMAT_IDS or custom.get(fmt, False):
            styles.add(i)
    return styles


def _epoch(archive: zipfile.ZipFile) -> dt.datetime:
    settings = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    chosen = "0" if settings is None else settings.get("date1904", "0")
    return _EPOCH_1904 if chosen in ("1", "true") else _EPOCH


def _sheets(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    out = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_DOC_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def _number_text(value: str) -> str:
    text = format(Decimal(value), "f")
    if "." in text:
        text = text.rstrip("0")
        text = text + "0" if text.endswith(".") else text
    return text


def _cell_text(cell, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else _text(node)
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    raw = value.text
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    if kind in ("e", "str"):
        return raw
    if int(cell.get("s", "0")) in date_styles:
        moment = epoch + dt.timedelta(days=float(raw))
        return moment.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    return _number_text(raw)


def workbook_rows(content: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """Rows of every sheet of one workbook: (sheet name, row number from 0, cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{_MAIN}si")]
        date_styles, epoch = _date_styles(archive), _epoch(archive)
        for name, path in _sheets(archive):
            with archive.open(path) as part:
                next_row = 0
                for _, node in ElementTree.iterparse(part):
                    if node.tag != f"{_MAIN}row":
                        continue
                    row_no = int(node.get("r")) - 1 if node.get("r") else next_row
                    cells: list[str | None] = []
                    for position, cell in enumerate(node.findall(f"{_MAIN}c")):
                        index = _column_index(cell.get("r")) if cell.get("r") else position
                        cells.extend([None] * (index - len(cells) + 1))
                        cells[index] = _cell_text(cell, shared, date_styles, epoch)
                    yield name, row_no, cells
                    next_row = row_no + 1
                    node.clear()
