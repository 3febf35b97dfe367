"""Spreadsheet (SpreadsheetML) and CSV export of report rows.

A workbook is one sheet: a bold row of captions, a bold row of camelCase
field names, then one row per data row, every text cell sanitised for XML.
Rendering runs on executors: each data row becomes one line, rows are
numbered in the report's order, split into files of at most `chunk` rows,
and every file gets its own header and footer lines so that it is a
complete document. A file is a folder of parts that follow each other by name:
up to PART_ROWS data rows to a part, each written by a task of its own, so that no task
holds a whole report, however long.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.ordering import with_row_number
from vigil.functions.text import sanitize, unescape

HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<?mso-application progid="Excel.Sheet"?>',
    '<Workbook xmlns="urn:schemas-microsoft-com:office:spreadsheet" '
    'xmlns:ss="urn:schemas-microsoft-com:office:spreadsheet">',
    '<Styles><Style ss:ID="header"><Font ss:Bold="1"/></Style></Styles>',
)
FOOTER = ("</Table>", "</Worksheet>", "</Workbook>")
LAST = 1 << 62
PART_ROWS = 100_000


@dataclass(frozen=True)
class Field:
    column: str
    caption: str
    number: bool = False

    @property
    def camel(self) -> str:
        head, *rest = self.column.split("_")
        return head + "".join(part.capitalize() for part in rest)


def _cell(value: Column, number: bool) -> Column:
    kind = "Number" if number else "String"
    text = F.coalesce(value.cast("string"), F.lit("0")) if number else sanitize(value)
    return F.concat(F.lit(f'<Cell><Data ss:Type="{kind}">'), text, F.lit("</Data></Cell>"))


def _header_row(texts: Sequence[str]) -> str:
    cells = "".join(f'<Cell><Data ss:Type="String">{t}</Data></Cell>' for t in texts)
    return f'<Row ss:StyleID="header">{cells}</Row>'


def _head(fields: Sequence[Field], sheet: str) -> list[str]:
    """The lines of a workbook before its data."""
    return [*HEADER, f'<Worksheet ss:Name="{sheet}"><Table>', _header_row([f.caption for f in fields]),
            _header_row([f.camel for f in fields])]


def render_lines(rows: DataFrame, fields: Sequence[Field], order: Sequence[Column], keys: Sequence[str] = (),
                 chunk: int | None = None) -> DataFrame:
    """Data lines: keys, line (1-based per key), file_number, text."""
    cells = [_cell(F.col(f.column), f.number) for f in fields]
    text = F.concat(F.lit("<Row>"), *cells, F.lit("</Row>"))
    numbered = with_row_number(rows, [F.col(k) for k in keys] + list(order), "_global")
    if keys:
        first = numbered.groupBy(*keys).agg(F.min("_global").alias("_first"))
        numbered = numbered.join(first, list(keys))
        line = F.col("_global") - F.col("_first") + 1
    else:
        line = F.col("_global")
    lines = numbered.select(*keys, line.cast("bigint").alias("line"), text.alias("text"), *[F.col(f.column) for f in fields])
    file_number = F.lit(1) if chunk is None else F.floor((F.col("line") - 1) / F.lit(chunk)) + 1
    return lines.withColumn("file_number", file_number.cast("int"))


def write_workbooks(lines: DataFrame, fields: Sequence[Field], sheet: str, path: str,
                    files: DataFrame) -> DataFrame:
    """Write one complete workbook per (keys..., file_number) and return its manifest.

    files: the (keys..., file_number) that must exist, including header-only
    files for reports without rows.
    """
    keys = [c for c in files.columns if c != "file_number"]
    head = _head(fields, sheet)
    fixed = [(i - len(head), t) for i, t in enumerate(head)] + [(LAST + i, t) for i, t in enumerate(FOOTER)]
    fixed_lines = F.explode(F.array(*[F.struct(F.lit(s).cast("bigint").alias("seq"), F.lit(t).alias("text"))
                                      for s, t in fixed]))
    frame = files.select(*keys, "file_number", fixed_lines.alias("x")).select(
        *keys, "file_number", "x.seq", "x.text")
    parts = [*keys, "file_number"]
    data = lines.select(*parts, F.col("line").alias("seq"), "text")
    doc = frame.unionByName(data)
    # The header goes with the first part and the footer with the last, so most files have one part.
    bounds = data.groupBy(*parts).agg(F.min("seq").alias("_first"), F.max("seq").alias("_last"))
    place = F.least(F.greatest("seq", "_first"), F.col("_last")) - F.col("_first")
    dealt = doc.join(bounds, parts, "left").withColumn("part", F.coalesce(F.floor(place / PART_ROWS), F.lit(0)))
    (dealt.repartition(*parts, "part").sortWithinPartitions(*parts, "part", "seq").select(*parts, "part", "text")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts, "part").text(path))
    return doc.groupBy(*parts).agg(
        F.sum(F.octet_length("text") + 1).cast("bigint").alias("size_bytes"),
        F.count_if((F.col("seq") >= 1) & (F.col("seq") < LAST)).cast("bigint").alias("data_rows"),
        F.min(F.when((F.col("seq") >= 1) & (F.col("seq") < LAST), F.col("seq"))).alias("first_line"),
        F.max(F.when((F.col("seq") >= 1) & (F.col("seq") < LAST), F.col("seq"))).alias("last_line"),
    )


def export_sheet(rows: DataFrame, fields: Sequence[Field], sheet: str, path: str, order: Sequence[Column],
                 keys: Sequence[str] = (), requests: DataFrame | None = None,
                 chunk: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Render and write rows as workbooks; returns (data lines, manifest).

    Without keys there is one report; with keys (such as run_id), one
    report per key value, and `requests` lists the key values that need a
    file even when they have no rows.
    """
    # Rendered once into the shared checkpoint folder: the files, their headers and the
    # manifest all read these lines instead of recomputing the report and its numbering.
    lines = render_lines(rows, fields, order, keys, chunk).checkpoint(eager=True)
    present = lines.select(*keys, "file_number").distinct()
    if keys:
        base = requests.select(*keys) if requests is not None else rows.select(*keys).distinct()
    else:
        base = rows.sparkSession.range(1).select()
    empty = base.withColumn("file_number", F.lit(1)).join(present.select(*keys).distinct(), list(keys), "left_anti") \
        if keys else base.withColumn("file_number", F.lit(1))
    files = present.unionByName(empty).distinct()
    manifest = write_workbooks(lines, fields, sheet, path, files)
    return lines, manifest


DATA_ROW = r'^<Row>(<Cell><Data ss:Type="(String|Number)">([^<&]|&(amp|lt|gt|quot|apos);)*+</Data></Cell>)*+</Row>$'


def read_workbooks(spark: SparkSession, path: str, fields: Sequence[Field], sheet: str, keys: Sequence[str]) -> DataFrame:
    """The data rows of written workbooks: keys, file_number, line (running on over the files of a key) and cells.

    Cells are as a reader of the file sees them. The parts of a file are read side by
    side. Every file must be a complete document, with its header, both header rows, well-formed rows
    and its footer in their places; otherwise ValueError is raised.
    """
    file, head = [*keys, "file_number"], _head(fields, sheet)
    text = spark.read.text(path).select(*file, "part", F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_block_start").alias("block"),
                                        F.monotonically_increasing_id().alias("id"), "value")
    numbered = with_row_number(text, [F.col(c) for c in (*file, "part", "name", "block", "id")], "n")
    files = numbered.groupBy(*file).agg(F.min("n").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy(*keys).orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    frame = len(head) + len(FOOTER)
    files = files.withColumn("before", F.coalesce(F.sum(F.col("lines") - frame).over(earlier), F.lit(0)))
    place, left = F.col("n") - F.col("first"), F.col("first") + F.col("lines") - F.col("n")
    fixed = F.when(place < len(head), F.get(F.array(*map(F.lit, head)), place.cast("int"))).when(
        left <= len(FOOTER), F.get(F.array(*map(F.lit, FOOTER)), (len(FOOTER) - left).cast("int")))
    rows = numbered.join(files, file).select(*file, "value", fixed.alias("fixed"), (F.col("before") + place - len(head) + 1).alias("line"))
    broken = rows.filter(~F.coalesce(F.col("value") == F.col("fixed"), F.col("value").rlike(DATA_ROW)))
    if (first := broken.head()) is not None:
        raise ValueError(f"not a complete workbook: {first['value'][:200]!r} in {[first[c] for c in file]}")
    cells = F.regexp_extract_all("value", F.lit('">([^<]*)</Data>'), 1)
    return rows.filter("fixed is null").select(*file, "line", F.transform(cells, unescape).alias("cells"))


def _csv_line(values: Sequence[Column]) -> Column:
    """One CSV record: null as an empty field, '' and fields with commas, quotes or line breaks in quotes."""
    quoted = [F.when(v.rlike(r'[",\r\n]|^$'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(
        F.coalesce(v, F.lit(""))) for v in values]
    return F.concat_ws(",", *quoted)


def export_csv(rows: DataFrame, path: str, order: Sequence[Column]) -> DataFrame:
    """Write rows as CSV in order, with one header line; returns the written rows, read back as text, with line numbers.

    The file is a folder of parts that follow each other by name; the first one begins with the header.
    """
    spark, names = rows.sparkSession, rows.columns
    numbered = with_row_number(rows, list(order), "line")
    header = spark.range(1).select(F.lit(0).cast("bigint").alias("line"), _csv_line([F.lit(c) for c in names]).alias("text"))
    data = numbered.select("line", _csv_line([F.col(c).cast("string") for c in names]).alias("text"))
    part = F.floor((F.greatest("line", F.lit(1)) - 1) / PART_ROWS)
    (header.unionByName(data).repartitionByRange(part).sortWithinPartitions("line").select("text")
     .write.mode("overwrite").text(path))
    return read_csv(spark, path, names)


def read_csv(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """The rows of a CSV export as text, with line numbers from 1; ValueError if its header isn't `names`."""
    # The text for null can't be part of a file, so that '' in quotes stays apart from an empty field.
    columns = [f"c{i}" for i in range(len(names))]
    read = spark.read.schema(", ".join(f"{c} string" for c in columns)).csv(
        path, multiLine=True, escape='"', nullValue="\0", emptyValue="", maxCharsPerColumn=-1)
    placed = read.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_id"))
    lines = with_row_number(placed, [F.col("_file"), F.col("_id")], "line").withColumn("line", F.col("line") - 1)
    first = lines.filter("line = 0").select(*columns).head()
    if first is None or list(first) != list(names):
        raise ValueError(f"the file does not begin with the header {list(names)}")
    return lines.filter("line > 0").select("line", *(F.col(c).alias(n) for c, n in zip(columns, names)))


# Column captions of the exported reports.
TOTALS_FIELDS = (
    Field("total", "Total payments", True),
    Field("total_without_result", "Payments without hits", True),
    Field("total_with_result", "Payments with hits", True),
    Field("total_allow", "Allowed", True),
    Field("total_review", "For review", True),
    Field("total_deny", "Denied", True),
    Field("total_bypass", "Bypassed", True),
)

BLOCK_CAPTIONS = (("", "All"), ("i_", "Incoming"), ("o_", "Outgoing"), ("t_", "Transit"), ("m_", "Inter-branch"),
                  ("v_", "Intra-branch"))

TOTALS_BY_TYPE_FIELDS = tuple(
    Field(prefix + f.column, f"{block}: {f.caption}", True) for prefix, block in BLOCK_CAPTIONS for f in TOTALS_FIELDS)

LIST_TOTALS_FIELDS = (
    Field("list_code", "List code"),
    Field("total_with_list", "Payments on list", True),
    Field("total_allow", "Allowed hits", True),
    Field("total_review", "Hits for review", True),
    Field("total_deny", "Denied hits", True),
    Field("total_bypass", "Bypassed hits", True),
)

LIST_TOTALS_BY_TYPE_FIELDS = (LIST_TOTALS_FIELDS[0],) + tuple(
    Field(prefix + f.column, f"{block}: {f.caption}", True) for prefix, block in BLOCK_CAPTIONS
    for f in LIST_TOTALS_FIELDS[1:])

SUBJECT_FIELDS = (
    Field("list_code", "List code"),
    Field("name_figurant", "Listed subject"),
    Field("president_group", "Group"),
    Field("auto_login", "Auto-login"),
    Field("exclusion_phrase", "Exclusion phrases"),
    Field("total", "Hits", True),
    Field("total_allow", "Allowed", True),
    Field("total_review", "For review", True),
    Field("total_deny", "Denied", True),
    Field("total_bypass", "Bypassed", True),
)

REVIEW_FIELDS = tuple(Field(c, c.replace("_", " ").capitalize()) for c in (
    "corr_id", "message_timestamp", "algorithm", "match_value", "match_payment_field", "match_payment_value",
    "list_code", "name_figurant", "president_group", "auto_login", "has_exclusion", "exclusion_phrase",
    "exclusion_name_list", "is_bypass", "transaction_resolution", "figurant_resolution", "payment_id",
    "payment_purpose", "account_debet", "account_credit", "payer_inn", "payer_name", "payer_account_number",
    "payer_document_type", "payer_bank_name", "payer_bank_account_number", "receiver_account_number",
    "receiver_name", "receiver_inn", "receiver_bank_name", "receiver_bank_account_number",
    "receiver_document_type", "amount", "currency", "currency_control",
))

SHEETS = {
    "totals": ("Totals", TOTALS_FIELDS, ()),
    "totals_by_payment_type": ("TotalsByPaymentType", TOTALS_BY_TYPE_FIELDS, ()),
    "list_totals": ("ListTotals", LIST_TOTALS_FIELDS, ("list_code",)),
    "list_totals_by_payment_type": ("ListTotalsByPaymentType", LIST_TOTALS_BY_TYPE_FIELDS, ("list_code",)),
    "figurants": ("Figurants", SUBJECT_FIELDS, ("list_code", "name_figurant", "president_group", "auto_login",
                                                "exclusion_phrase", "exclusion_name_list")),
    "review": ("Review", REVIEW_FIELDS, ("message_timestamp", "match_id")),
}


def file_name(code: str, created: Column, resolution: Column | None = None) -> Column:
    """'<report>__<yyyyMMddHHmm>.xls', or 'review_<filter>_<yyyyMMdd>_<HHmm>.xls' for review."""
    if code == "review":
        return F.concat(F.lit("review_"), F.coalesce(resolution, F.lit("review")), F.lit("_"),
                        F.date_format(created, "yyyyMMdd_HHmm"), F.lit(".xls"))
    return F.concat(F.lit(f"{code}__"), F.date_format(created, "yyyyMMddHHmm"), F.lit(".xls"))


def first_order(code: str) -> list[Column]:
    """Export order of a report: list code then name for subjects, the key columns otherwise."""
    return [F.col(c) for c in SHEETS[code][2]]
