"""Values-only workbook files (one sheet per file) built and read on executors.

No spreadsheet library is installed, so the few parts of the Office Open
XML package a values-only sheet needs are written and parsed with ``zipfile``
and ``xml``.  Numbers become numeric cells and everything else inline text.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.sources.landing import write_bytes

MAX_SHEET_ROWS = 1_048_576
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '{sheets}</Types>')
_SHEET_TYPE = ('<Override PartName="/xl/worksheets/sheet{i}.xml" '
               'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'officeDocument" Target="xl/workbook.xml"/></Relationships>')


def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, v) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return f'<c r="{ref}"><v>{v}</v></c>'
    text = escape(str(v), {"\r": "&#13;"})
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _sheet_xml(rows) -> str:
    out = ['<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
           '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{_col_letter(c)}{r}", v) for c, v in enumerate(row))
        out.append(f'<row r="{r}">{cells}</row>')
    out.append("</sheetData></worksheet>")
    return "".join(out)


def workbook_bytes(sheets: list[tuple[str, list]]) -> bytes:
    """A workbook with the given (sheet name, rows) in order."""
    for name, rows in sheets:
        if len(rows) > MAX_SHEET_ROWS:
            raise ValueError(f"sheet {name} has {len(rows)} rows; a sheet holds {MAX_SHEET_ROWS}")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES.format(
            sheets="".join(_SHEET_TYPE.format(i=i + 1) for i in range(len(sheets)))))
        z.writestr("_rels/.rels", _ROOT_RELS)
        sheet_tags = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                             for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   f'xmlns:r="{_REL_NS}"><sheets>{sheet_tags}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{_REL_NS}/worksheet" '
                       f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'{rels}</Relationships>')
        for i, (_, rows) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet_xml(rows))
    return buf.getvalue()


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_rows(data: bytes) -> list[list]:
    """Cell values of the first sheet as text (empty cells None), row by row."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_REL_NS}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rid)
        target = target.lstrip("/")
        if not target.startswith("xl/"):
            target = "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in sst]
        sheet = ElementTree.fromstring(z.read(target))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                v = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                node = c.find("m:v", _NS)
                v = None if node is None else node.text
                if kind == "s" and v is not None:
                    v = shared[int(v)]
            values[_col_index(c.get("r"))] = v
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _sheet_reader(columns: list[str], skip: int):
    import pandas as pd

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rsplit("/", 1)[-1]
                for row in first_sheet_rows(bytes(content))[skip:]:
                    values = [None if v in (None, "") else v for v in row[:len(columns)]]
                    values += [None] * (len(columns) - len(values))
                    out.append([name, *values])
                    if len(out) >= 50_000:
                        yield pd.DataFrame(out, columns=["workbook", *columns], dtype=object)
                        out = []
            yield pd.DataFrame(out, columns=["workbook", *columns], dtype=object)
    return parse


def read_workbooks(spark, paths, columns: list[str], skip: int = 1):
    """First sheet of every workbook, ``skip`` rows dropped, columns bound by position.

    Each workbook is opened by the task that reads it (a sheet is bounded by
    the format's row limit).
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    schema = "workbook string, " + ", ".join(f"{c} string" for c in columns)
    return files.mapInPandas(_sheet_reader(columns, skip), schema)


def write_workbooks(rows: DataFrame, columns: list[str], order: str, folder: str, most_rows: int = MAX_SHEET_ROWS - 1) -> DataFrame:
    """Write one workbook per value of ``workbook`` (a name without ending), each with a header and one sheet.

    What does not fit into a sheet continues in further workbooks, whose names
    end in ``_2``, ``_3`` and so on.  Returns stem, workbook (the file's name),
    rows, bytes and path of each; its rows are computed once.
    """
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        stem, part = pdf["workbook"].iloc[0], int(pdf["_part"].iloc[0])
        body = pdf.sort_values("_place")[columns]
        cells = [[None if pd.isna(v) else float(v) if hasattr(v, "as_tuple") else v for v in r] for r in body.itertuples(index=False)]
        name = f"{stem}_{part}.xlsx" if part > 1 else f"{stem}.xlsx"
        data = workbook_bytes([("sheet1", [columns, *cells])])
        write_bytes(f"{folder}/{name}", data)
        return pd.DataFrame({"stem": [stem], "workbook": [name], "rows": [len(body)], "bytes": [len(data)], "path": [f"{folder}/{name}"]})

    place = F.row_number().over(Window.partitionBy("workbook").orderBy(order))
    parts = (rows.select("workbook", *columns, place.alias("_place"))
             .withColumn("_part", F.ceil(F.col("_place") / most_rows)))
    books = parts.groupBy("workbook", "_part").applyInPandas(write, "stem string, workbook string, rows long, bytes long, path string").persist()
    books.count()
    return books
