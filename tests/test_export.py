"""Sanitising, control-character detection, workbook and CSV export on made-up rows."""

from __future__ import annotations

import csv
import glob
import os
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from vigil.functions.text import clean, control_codes, has_control, sanitize, xml_text_error
from vigil.operators import export as E

NS = {"ss": "urn:schemas-microsoft-com:office:spreadsheet"}

# Made-up texts with every character class the exporter must handle.
ODD_TEXTS = [
    ("plain", "ООО \"Ромашка\" & <Co> 'x'"),
    ("controls", "a\x01b\x0bc\x0cd"),
    ("breaks", "line1\r\n\r\nline2\tend"),
    ("null", None),
    ("spaces", "  padded  "),
]


def test_sanitize(spark):
    df = spark.createDataFrame(ODD_TEXTS, "k string, v string")
    out = {r["k"]: r["s"] for r in df.select("k", sanitize(F.col("v")).alias("s")).collect()}
    assert out["plain"] == "ООО &quot;Ромашка&quot; &amp; &lt;Co&gt; &apos;x&apos;"
    assert out["controls"] == "abcd"
    assert out["breaks"] == "line1 line2 end"
    assert out["null"] == ""
    assert out["spaces"] == "  padded  "
    assert all(ord(ch) >= 32 for v in out.values() for ch in v)


def test_control_codes_and_xml_errors(spark):
    df = spark.createDataFrame([("a\x01b\x0bc\x01",), ("fine\ttext",), ("x < y",), ("a & b",), ("a &amp; b",)], "v string")
    rows = df.select(control_codes(F.col("v")).alias("c"), has_control(F.col("v")).alias("h"),
                     xml_text_error(F.col("v")).alias("e")).collect()
    assert rows[0]["c"] == "1,11,1" and rows[0]["h"]
    assert rows[1]["c"] == "" and not rows[1]["h"] and rows[1]["e"] is None
    assert rows[2]["e"] == "unescaped '<'"
    assert rows[3]["e"] == "unescaped '&'"
    assert rows[4]["e"] is None


def _workbooks(path):
    files = sorted(glob.glob(os.path.join(path, "**", "part-*"), recursive=True))
    docs = {}
    for f in files:
        number = int(f.split("file_number=")[1].split(os.sep)[0])
        docs[number] = ET.parse(f).getroot()
    return docs


def test_workbooks_are_complete_documents(spark):
    out = tempfile.mkdtemp(prefix="vigil-export-")
    rows = spark.createDataFrame([(f"L{i}", v, i) for i, (_, v) in enumerate(ODD_TEXTS)],
                                 "list_code string, name string, total long")
    fields = (E.Field("list_code", "List"), E.Field("name", "Name"), E.Field("total", "Total", True))
    lines, manifest = E.export_sheet(rows, fields, "Odd", f"{out}/odd", [F.col("list_code")], chunk=2)
    docs = _workbooks(f"{out}/odd")
    assert sorted(docs) == [1, 2, 3]
    data_rows = 0
    for number, root in docs.items():
        table_rows = root.findall(".//ss:Table/ss:Row", NS)
        assert len(table_rows) >= 3
        captions = [d.text for d in table_rows[1].findall(".//ss:Data", NS)]
        assert captions == ["listCode", "name", "total"]
        data_rows += len(table_rows) - 2
    assert data_rows == len(ODD_TEXTS)
    m = {r["file_number"]: r for r in manifest.collect()}
    assert m[3]["data_rows"] == 1 and m[1]["first_line"] == 1 and m[3]["last_line"] == 5
    sizes = {n: os.path.getsize(glob.glob(f"{out}/odd/file_number={n}/part=0/part-*")[0]) for n in docs}
    assert all(sizes[n] == m[n]["size_bytes"] for n in docs)


def test_workbooks_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(E, "PART_ROWS", 2)
    texts = [*(v for _, v in ODD_TEXTS), "&amp;lt; <b>", "", "\u2028 \u0085 end"]
    rows = spark.createDataFrame([(day, f"{i}", v) for day in ("a", "b") for i, v in enumerate(texts * (1 + (day == "b")))], "day string, k string, name string")
    fields = (E.Field("k", "Key"), E.Field("name", "Name"))
    requests = spark.createDataFrame([("a",), ("b",), ("none",)], "day string")
    lines, _ = E.export_sheet(rows, fields, "Odd", f"{tmp_path}/odd", [F.col("k"), F.col("name")], keys=["day"], requests=requests, chunk=5)
    expected = {(r["day"], r["line"], r["file_number"], r["k"], r["c"]) for r in lines.select("*", clean(F.col("name")).alias("c")).collect()}
    read = E.read_workbooks(spark, f"{tmp_path}/odd", fields, "Odd", ["day"])
    assert {(r["day"], r["line"], r["file_number"], *r["cells"]) for r in read.collect()} == expected and len(expected) == 24
    part = glob.glob(f"{tmp_path}/odd/day=none/file_number=1/part=0/part-*")[0]
    os.remove(os.path.join(os.path.dirname(part), f".{os.path.basename(part)}.crc"))
    with open(part, encoding="utf-8") as file:
        text = file.read()
    for broken in (text.replace("</Table>", "<Row>", 1), text.replace("name", "other"), text.replace("</Workbook>\n", "")):
        with open(part, "w", encoding="utf-8") as file:
            file.write(broken)
        with pytest.raises(ValueError, match="not a complete workbook"):
            E.read_workbooks(spark, f"{tmp_path}/odd", fields, "Odd", ["day"])


def test_empty_report_gives_header_only_file(spark):
    out = tempfile.mkdtemp(prefix="vigil-export-")
    rows = spark.createDataFrame([], "list_code string, total long")
    fields = (E.Field("list_code", "List"), E.Field("total", "Total", True))
    E.export_sheet(rows, fields, "Empty", f"{out}/empty", [F.col("list_code")])
    docs = _workbooks(f"{out}/empty")
    assert list(docs) == [1]
    assert len(docs[1].findall(".//ss:Table/ss:Row", NS)) == 2


def test_csv_round_trip(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="vigil-csv-")
    monkeypatch.setattr(E, "PART_ROWS", 2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    data = [("b", 'with "quote", comma', 2), ("a", "line\nbreak", 1), ("c", None, 3), ("d", "", 4), ("e", "  padded ", 5)]
    rows = spark.createDataFrame(data, "k string, text string, n long")
    returned = E.export_csv(rows, f"{out}/r.csv", [F.col("k")]).orderBy("line").collect()
    expected = [(k, text, str(n)) for k, text, n in sorted(data)]
    assert [tuple(r) for r in returned] == [(i, *row) for i, row in enumerate(expected, 1)]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [open(f, newline="", encoding="utf-8").read() for f in sorted(glob.glob(f"{out}/r.csv/part-*"))]
    assert len([p for p in parts if p]) > 1
    parsed = list(csv.reader("".join(parts).splitlines(keepends=True)))
    assert parsed == [["k", "text", "n"]] + [[v or "" for v in row] for row in expected]


def test_csv_without_rows_is_a_header(spark, tmp_path):
    rows = spark.createDataFrame([], "k string, n long")
    assert E.export_csv(rows, f"{tmp_path}/r.csv", [F.col("k")]).collect() == []
