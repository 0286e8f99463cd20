"""Decoding of incoming files: CSV as column expressions, and helpers that take one
file's bytes inside Arrow batches, with the files spread over tasks.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts a CSV cell may hold to mean "missing" (the usual spreadsheet and
# dataframe markers), compared exactly.
CSV_NA = frozenset(["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])

# A quoted field may hold commas, line breaks and doubled quotes; without a closing quote it runs to the end.
QUOTED = r'"((?:[^"]++|"")*+)(?:"([^,\r\n]*+))?+'
CSV_FIELD = rf"(?:{QUOTED}|[^,\r\n]*+)"
CSV_LINE = f"{CSV_FIELD}(?:,{CSV_FIELD})*+"


def text(content: str) -> Column:
    """A binary column as text: UTF-8 when valid, else Latin-1."""
    raw = F.col(content).cast("string")
    return F.when(F.is_valid_utf8(raw), raw).otherwise(F.decode(F.col(content), "ISO-8859-1"))


def csv_lines(text: Column) -> Column:
    """The records of a CSV text, header first, without blank lines."""
    return F.filter(F.regexp_extract_all(text, F.lit(CSV_LINE), F.lit(0)), lambda line: line != "")


def csv_fields(line: Column) -> Column:
    """The fields of one CSV record, without their quotes."""
    def plain(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, QUOTED, 2))).otherwise(field)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({CSV_FIELD})"), F.lit(1)), plain)


def decode(data: bytes) -> tuple[str, str]:
    """Text and encoding name: UTF-8 when valid, else Latin-1."""
    try:
        return data.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return data.decode("latin-1"), "latin-1"


def csv_records(text: str):
    """Header and data records of a CSV text; blank lines are skipped."""
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(text, newline=""))
    header = None
    for row in reader:
        if not row:
            continue
        if header is None:
            header = row
            continue
        yield header, row
    if header is None:
        return


def csv_header(text: str) -> list[str] | None:
    csv.field_size_limit(sys.maxsize)
    for row in csv.reader(io.StringIO(text, newline="")):
        if row:
            return row
    return None


class _Num(str):
    """A JSON number kept as the text it was written with."""


def _loads(s: str):
    return json.loads(s, parse_int=_Num, parse_float=_Num, parse_constant=_Num)


def json_records(text: str) -> list[dict] | None:
    """Records of a JSON text: newline-delimited objects, else one array of
    objects or one object.  ``None`` when the text does not parse."""
    lines = [ln for ln in text.split("\n") if ln.strip()]
    if not lines:
        return None
    try:
        parsed = [_loads(ln) for ln in lines]
        if all(isinstance(p, dict) for p in parsed):
            return parsed
    except ValueError:
        pass
    try:
        whole = _loads(text)
    except ValueError:
        return None
    if isinstance(whole, dict):
        return [whole]
    if isinstance(whole, list) and all(isinstance(x, dict) for x in whole):
        return whole
    return None


def _json_text(v) -> str:
    """JSON text with numbers as they were written."""
    if isinstance(v, _Num):
        return str(v)
    if isinstance(v, list):
        return "[" + ",".join(map(_json_text, v)) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{_json_text(k)}:{_json_text(x)}" for k, x in v.items()) + "}"
    return json.dumps(v, ensure_ascii=False)


def flatten(record: dict, prefix: str = "") -> dict[str, str | None]:
    """Leaf fields with dotted names; strings as is, other scalars and arrays as JSON text."""
    out: dict[str, str | None] = {}
    for k, v in record.items():
        name = f"{prefix}{k}"
        if isinstance(v, dict):
            out.update(flatten(v, name + "."))
        elif v is None:
            out[name] = None
        elif isinstance(v, _Num):
            out[name] = str(v)
        elif isinstance(v, bool):
            out[name] = "true" if v else "false"
        elif isinstance(v, str):
            out[name] = v
        else:
            out[name] = _json_text(v)
    return out


def normalize_name(name: str) -> str:
    """Strip, lower-case, and turn spaces and hyphens into underscores; dots stay."""
    return re.sub(r"[ \-]", "_", name.strip().lower())


def parquet_table(data: bytes):
    import pyarrow.parquet as pq
    return pq.read_table(io.BytesIO(data))


def parquet_rows(data: bytes) -> int:
    return parquet_footer(data)[0]


def parquet_footer(data: bytes):
    """Number of rows and Arrow schema; no row is read."""
    import pyarrow.parquet as pq
    file = pq.ParquetFile(io.BytesIO(data))
    return file.metadata.num_rows, file.schema_arrow


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def workbook_rows(data: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet of an .xlsx workbook, row by row."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        target = "xl/worksheets/sheet1.xml"
        if first is not None and "xl/_rels/workbook.xml.rels" in z.namelist():
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            rid = first.get(_REL)
            for rel in rels:
                if rel.get("Id") == rid:
                    t = rel.get("Target").lstrip("/")
                    target = t if t.startswith("xl/") else "xl/" + t
        sheet = ET.fromstring(z.read(target))
        rows = []
        for r in sheet.iter(f"{{{_NS['m']}}}row"):
            cells: dict[int, str | None] = {}
            for c in r.findall("m:c", _NS):
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    text = shared[int(v.text)]
                elif kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    text = v.text if v is not None else None
                cells[_col_index(c.get("r"))] = text
            if cells:
                width = max(cells)
                rows.append([cells.get(i) for i in range(1, width + 1)])
        return rows
