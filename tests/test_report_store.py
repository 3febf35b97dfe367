"""The report store: refresh and upkeep change what they should and nothing on a second run."""

from __future__ import annotations

import datetime as dt
import glob
import json
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from builders import batches_df, envelope, hit, response
from vigil.operators import export as E
from vigil.operators import materialize as M
from vigil.operators.facts import Facts
from vigil.operators.ingest import Ingest

AS_OF = dt.datetime(2025, 3, 31)
TYPES = [(i, code, code, 30, 7) for i, code in enumerate(M.REPORT_CODES, 1)] + [(7, "other", "other", 1, 1)]
RUNS = ("id long, report_type_id int, name string, initiator string, created_datetime timestamp, status string, "
        "remove_date date, start_date date, end_date date, parameters string")
TOTALS = "id long, run_id long, stored_at timestamp, list_code string, " + ", ".join(f"{c} long" for c in (
    "total_with_list", "total_without_list", "total_allow", "total_review", "total_deny", "total_bypass"))
FILES = ("id long, run_id long, file_name string, file_format string, created_datetime timestamp, size_bytes long, "
         "sheets int, data_rows long")
READ = {"ss": "urn:schemas-microsoft-com:office:spreadsheet"}


@pytest.fixture(scope="module")
def types(spark):
    return spark.createDataFrame(TYPES, "id int, code string, name string, system_ttl_days int, user_ttl_days int")


@pytest.fixture(scope="module")
def facts(spark):
    # Made-up payments: two on list A and one on B on the 10th, one on A on the 11th.
    envelopes = [envelope(response([hit(list_code="A"), hit(list_code="B")])), envelope(response([hit(list_code="A", auto=True)])),
                 envelope(response([hit(list_code="A")]), out_ts="2025-03-11T09:00:00.000"), envelope()]
    staged = Ingest(batches_df(spark, [(1, envelopes)]))
    return Facts(staged.results.persist(), staged.hits.persist(), staged.matches.persist())


def run(number, kind=3, start="2025-03-10", end="2025-03-11", status="done", remove="2025-12-31", parameters=None):
    day = lambda text: dt.date.fromisoformat(text) if text else None
    return number, kind, f"run {number}", "system", dt.datetime(2025, 3, 12, 1, number), status, day(remove), day(start), day(end), parameters


def test_long_report_is_written_in_ordered_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(E, "PART_ROWS", 7)
    rows = spark.range(50).select(F.format_string("L%03d", "id").alias("list_code"))
    E.export_sheet(rows, (E.Field("list_code", "List"),), "Long", f"{tmp_path}/long", [F.col("list_code")])
    parts = sorted(glob.glob(f"{tmp_path}/long/file_number=1/part=*/part-*"))
    assert len(parts) == 8
    cells = [d.text for d in ET.fromstring("".join(open(p, encoding="utf-8").read() for p in parts)).findall(".//ss:Data", READ)]
    assert cells == ["List", "listCode", *(f"L{i:03d}" for i in range(50))]
