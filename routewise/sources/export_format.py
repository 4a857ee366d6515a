"""Reading one delivered workbook (XLSX) into attempt rows.

This is the per-file helper that Spark tasks call, as Spark has no reader for
workbooks: it turns a file's bytes into rows and bad-line records.  Files are
spread over tasks by the Parquet scan of the files table; nothing here holds
more than one file.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from xml.etree import ElementTree

from routewise.sources.csv_lines import COLUMN_HEADERS

SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Header names in the files and the attempt columns they fill.
HEADER_TO_COLUMN = {name: column for column, names in COLUMN_HEADERS.items() for name in names}
TEXT_COLUMNS = ("country", "PSP", "card")
INT_COLUMNS = ("success", "three_d_secured")
OUTPUT_COLUMNS = ["row_label", "tmsp", "country", "amount", "success", "PSP", "three_d_secured", "card"]

SPREADSHEET_EPOCH = dt.datetime(1899, 12, 30)
_NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
_TIMESTAMP = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?")


class BadLine(ValueError):
    pass


def parse_number(text: str) -> float:
    if not _NUMBER.fullmatch(text):
        raise BadLine(f"bad number {text!r}")
    return float(text)


def parse_int(text: str) -> int:
    value = parse_number(text)
    if value != int(value):
        raise BadLine(f"bad integer {text!r}")
    return int(value)


def small_int(column: str, value: int) -> int:
    """The value, if it fits the column's type."""
    if abs(value) >= 1 << (63 if column == "row_label" else 31):
        raise BadLine(f"integer out of range {value!r}")
    return value


def parse_timestamp(text: str) -> dt.datetime:
    m = _TIMESTAMP.fullmatch(text)
    if not m:
        raise BadLine(f"bad timestamp {text!r}")
    try:
        frac = m.group(7)
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        return dt.datetime(*(int(m.group(i)) for i in range(1, 7)), micros)
    except ValueError as e:
        raise BadLine(f"bad timestamp {text!r}") from e


def serial_to_timestamp(value: float) -> dt.datetime:
    """Spreadsheet day number to a timestamp, rounded to the millisecond."""
    return SPREADSHEET_EPOCH + dt.timedelta(milliseconds=round(value * 86_400_000))


def _typed(column: str, text: str | None):
    if text is None or text == "":
        return None
    if column in TEXT_COLUMNS:
        return text
    if column == "amount":
        return parse_number(text)
    if column in INT_COLUMNS or column == "row_label":
        return small_int(column, parse_int(text))
    if column == "tmsp":
        return parse_timestamp(text)
    return text


def _header_map(header: list[str]) -> dict[int, str]:
    mapping = {0: "row_label"}
    for i, name in enumerate(header[1:], start=1):
        col = HEADER_TO_COLUMN.get(name)
        if col is not None:
            mapping[i] = col
    return mapping


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = wb.find(f"{SHEET_NS}sheets/{SHEET_NS}sheet")
    rid = first.get(f"{REL_NS}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{SHEET_NS}t")) for si in root.iter(f"{SHEET_NS}si")]


def _cell_value(cell, shared: list[str]):
    """(kind, value): kind is 'n' for numbers, 's' for text."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "s", "".join(t.text or "" for t in cell.iter(f"{SHEET_NS}t"))
    v = cell.find(f"{SHEET_NS}v")
    if v is None or v.text is None:
        return None, None
    if kind == "s":
        return "s", shared[int(v.text)]
    if kind in ("str", "e"):
        return "s", v.text
    if kind == "b":
        return "n", float(v.text)
    return "n", float(v.text)


def _sheet_typed(column: str, kind: str | None, value):
    if kind is None:
        return None
    if column in TEXT_COLUMNS:
        return value if kind == "s" else _number_text(value)
    if kind == "s":
        return _typed(column, value)
    if column == "tmsp":
        return serial_to_timestamp(value)
    if column in INT_COLUMNS or column == "row_label":
        if value != int(value):
            raise BadLine(f"bad integer {value!r}")
        return small_int(column, int(value))
    return float(value)


def _number_text(value: float) -> str:
    return str(int(value)) if value == int(value) else repr(value)


def parse_xlsx(content: bytes):
    """Rows of the first sheet, with ``line_no`` = sheet row number - 2."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(z)
    with z.open(_first_sheet_path(z)) as sheet:
        header: dict[int, str] | None = None
        width = 0
        for _, elem in ElementTree.iterparse(sheet):
            if elem.tag != f"{SHEET_NS}row":
                continue
            r = int(elem.get("r"))
            cells = {}
            for c in elem.iter(f"{SHEET_NS}c"):
                cells[_column_index(c.get("r"))] = _cell_value(c, shared)
            elem.clear()
            if header is None:
                names = {i: v for i, (k, v) in cells.items() if k == "s"}
                width = max(list(cells) + [0]) + 1
                header = _header_map([""] + [names.get(i, "") for i in range(1, width)])
                continue
            line_no = r - 2
            try:
                if cells and max(cells) >= width:
                    raise BadLine(f"cell beyond the header's {width} columns")
                values = dict.fromkeys(OUTPUT_COLUMNS)
                for i, (kind, value) in cells.items():
                    col = header.get(i)
                    if col is not None:
                        values[col] = _sheet_typed(col, kind, value)
                yield ("row", line_no, values)
            except (ValueError, OverflowError) as e:
                raw = ",".join("" if v is None else str(v) for _, v in (cells.get(i, (None, None)) for i in range(width)))
                yield ("bad", line_no, raw, str(e))


def parse_file(content: bytes | None):
    """Rows and bad lines of a workbook; one that can't be read ends with a bad line without a number."""
    try:
        yield from parse_xlsx(content)
    except (ValueError, LookupError, AttributeError, TypeError, OSError, zipfile.BadZipFile, zlib.error, ElementTree.ParseError) as e:
        yield ("bad", None, None, f"unreadable file: {e}")
