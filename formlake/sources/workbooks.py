"""Decode spreadsheet workbooks into the long table of cells.

A workbook is a zip of XML parts. Each task decodes the files of its
partition with the standard library (``zipfile`` and ``xml.etree``) inside
``mapInArrow``: many files per task, each part parsed as a stream and the
cells handed on in batches of bounded size.
Cached values are read, never formulas. A file that cannot be read
becomes one row carrying the error, and the job continues.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formlake import layout
from formlake.operators.forms import FORM_COLUMNS, FORM_ROWS, FORM_SCHEMA, is_temporary, is_workbook, under

CELLS_SCHEMA = (
    "path string, sheet string, cell_row int, cell_col string, value string, kind string, error string"
)
# Cells in an Arrow batch at most.
BATCH_CELLS = 50_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _elements(z: zipfile.ZipFile, part: str, tag: str, *emptied: str):
    """Each ``tag`` element of a part once it is complete. Elements are
    emptied after use, so a part is never held whole."""
    with z.open(part) as stream:
        for _, node in ElementTree.iterparse(stream):
            if node.tag == tag:
                yield node
            if node.tag in (tag, *emptied):
                node.clear()


def _number_text(raw: str) -> str:
    """Shortest decimal text of a stored number (``21.0`` -> ``21``)."""
    text = format(Decimal(repr(float(raw))), "f")
    return text.removesuffix(".0")


def _text_of(node) -> str:
    """The text of a string item, whole or in formatted runs; reading aids are left out."""
    parts = (part if part.tag == f"{_MAIN}t" else part.find(f"{_MAIN}t") for part in node if part.tag in (f"{_MAIN}t", f"{_MAIN}r"))
    return "".join(part.text or "" for part in parts if part is not None)


def _sheet_targets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for s in book.iter(f"{_MAIN}sheet"):
        t = target.get(s.get(f"{_REL}id"), "")
        t = t.lstrip("/")
        out.append((s.get("name"), t if t.startswith("xl/") else f"xl/{t}"))
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    part = "xl/sharedStrings.xml"
    return [_text_of(si) for si in _elements(z, part, f"{_MAIN}si")] if part in z.namelist() else []


def _sheet_cells(z: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple]:
    """(row, col, value, kind) of each cell of a sheet; a formula counts as its stored result."""
    for c in _elements(z, part, f"{_MAIN}c", f"{_MAIN}row"):
        m = _REF.match(c.get("r", ""))
        if not m:
            continue
        stored = c.get("t", "n")
        v = c.find(f"{_MAIN}v")
        if stored == "inlineStr":
            node = c.find(f"{_MAIN}is")
            value, kind = (_text_of(node), "text") if node is not None else (None, "empty")
        elif v is None or v.text is None:
            value, kind = None, "empty"
        elif stored == "s":
            value, kind = shared[int(v.text)], "text"
        elif stored == "b":
            value, kind = ("TRUE" if v.text == "1" else "FALSE"), "text"
        elif stored == "n":
            value, kind = _number_text(v.text), "number"
        else:
            value, kind = v.text, "text"
        yield int(m.group(2)), m.group(1), value, kind


def decode_workbook(path: str, content: bytes) -> list[tuple]:
    """Rows of (path, sheet, row, col, value, kind, error) for one file."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            shared = _shared_strings(z)
            return [(path, sheet, *cell, None) for sheet, part in _sheet_targets(z) for cell in _sheet_cells(z, part, shared)]
    except Exception as exc:  # any unreadable file becomes an error record
        return [(path, None, None, None, None, None, f"{type(exc).__name__}: {exc}")]


def decode_form(path: str, content: bytes) -> dict:
    """One form file as a row of ``FORM_SCHEMA``; only its form sheet is read."""
    rows: dict[int, dict] = {}
    has_osm = False
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            parts = [part for sheet, part in _sheet_targets(z) if sheet == layout.FORM_SHEET]
            shared = _shared_strings(z) if parts else []
            for part in parts:
                for row, col, value, kind in _sheet_cells(z, part, shared):
                    has_osm = True
                    if row in FORM_ROWS and col in FORM_COLUMNS:
                        rows.setdefault(row, {"cell_row": row}).update({col: value, f"{col}_kind": kind})
    except Exception:  # the outcome names the file as unreadable
        return {"path": path, "has_error": True, "has_osm": False, "rows": None}
    return {"path": path, "has_error": False, "has_osm": has_osm, "rows": [rows[row] for row in sorted(rows)]}


def _decode_batches(batches):
    names = ["path", "sheet", "cell_row", "cell_col", "value", "kind", "error"]
    types = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.string()]
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for p, c in zip(paths, contents):
            out = decode_workbook(p, c or b"")
            for start in range(0, len(out), BATCH_CELLS):
                cols = zip(*out[start : start + BATCH_CELLS])
                yield pa.RecordBatch.from_arrays([pa.array(list(col), t) for col, t in zip(cols, types)], names=names)


def read_workbook_cells(files: DataFrame, prefix: str = layout.LANDING_PREFIX) -> DataFrame:
    """Cells of every landing workbook (lock files excluded).

    The decoder only uses the standard library and pyarrow, so it is
    shipped to the executors by value: they need no copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    wb = files.filter(under(prefix) & is_workbook() & ~is_temporary()).select("path", "content")
    return wb.mapInArrow(_decode_batches, CELLS_SCHEMA)


def read_forms(files: DataFrame, prefix: str = layout.LANDING_PREFIX) -> DataFrame:
    """Every landing form file (lock files excluded) as one row (``FORM_SCHEMA``).

    Each file is read where its bytes are, so no cell is shuffled. A file that
    can't be read as a workbook is marked, whatever its name says it is.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    forms = files.filter(under(prefix) & is_workbook() & ~is_temporary()).select("path", "content")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                yield pa.RecordBatch.from_pylist([decode_form(path.as_py(), content.as_py() or b"")], schema)

    schema = to_arrow_schema(StructType.fromDDL(FORM_SCHEMA))
    return forms.mapInArrow(decoded, FORM_SCHEMA)
