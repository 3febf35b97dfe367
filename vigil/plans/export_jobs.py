"""Named export jobs: spreadsheet files per report, per run, the manifest, and CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.periods import normalise
from vigil.functions.text import sanitize
from vigil.operators import export as E
from vigil.operators import materialize as M
from vigil.operators import reports as R
from vigil.operators import review as V
from vigil.operators.report_store import recorded_files, write_run_files
from vigil.functions.text import clean, control_codes, has_control, xml_text_error
from vigil.plans.common import DEFAULT_AS_OF, DEFAULT_DAY, DEFAULT_END, DEFAULT_LAST_DAY, DEFAULT_START, ingest, pick
from vigil.session import new_run_dir
from vigil.sources import tables

REVIEW_TEXT_COLUMNS = ("corr_id", "algorithm", "match_value", "match_payment_field", "match_payment_value",
                       "list_code", "name_figurant", "president_group", "exclusion_phrase", "exclusion_name_list",
                       "is_bypass", "transaction_resolution", "figurant_resolution", "payment_type", "amount",
                       "payer_inn", "payer_name", "receiver_name", "payment_purpose")


def _review(spark: SparkSession, root: str, day) -> DataFrame:
    ing = ingest(spark, root)
    return V.review_of(ing.accepted, day, extra=True)


def sanitize_text(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Review text columns made safe for XML export."""
    cols = ("name_figurant", "payment_purpose", "receiver_name", "payer_name")
    return _review(spark, root, day).select("match_id", *[sanitize(F.col(c)).alias(c) for c in cols])


def find_bad_characters(spark: SparkSession, root: str, day=DEFAULT_DAY, limit: int = 1000) -> DataFrame:
    """Review cells with forbidden control characters, among the first `limit` rows in page order."""
    rows = V.review_by_resolution(_review(spark, root, day), "all")
    first = rows.orderBy(*V.PAGE_ORDER).limit(limit)
    numbered = V.number_in_page_order(first)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                                for c in REVIEW_TEXT_COLUMNS])).alias("cell")
    df = numbered.select("row_number", "corr_id", cells).select("row_number", "corr_id", "cell.field", "cell.value")
    bad = df.filter(has_control(F.col("value")))
    return bad.select("row_number", "corr_id", "field", F.substring("value", 1, 100).alias("preview"),
                      control_codes(F.col("value")).alias("codes")).orderBy("row_number", "field")


def check_xml_batches(spark: SparkSession, root: str, day=DEFAULT_DAY, size: int = 1000) -> DataFrame:
    """Render corr_id and subject name of review rows in batches; report which batches are valid XML."""
    rows = V.number_in_page_order(V.review_by_resolution(_review(spark, root, day), "all"))
    err = F.coalesce(xml_text_error(F.col("corr_id")), xml_text_error(F.col("name_figurant")))
    df = rows.select((F.floor((F.col("row_number") - 1) / size) + 1).cast("bigint").alias("batch_number"),
                     "row_number", err.alias("err"))
    first_error = F.min(F.when(F.col("err").isNotNull(), F.struct("row_number", "err")))
    out = df.groupBy("batch_number").agg(F.min("row_number").alias("first_row"), F.max("row_number").alias("last_row"),
                                         first_error.alias("e"))
    return out.select("batch_number", "first_row", "last_row", F.col("e").isNull().alias("valid"),
                      F.when(F.col("e").isNotNull(), F.concat(F.lit("row "), F.col("e.row_number").cast("string"),
                                                              F.lit(": "), F.col("e.err"))).alias("error")
                      ).orderBy("batch_number")


def _export(code: str, rows: DataFrame, path: str, chunk=None) -> tuple[DataFrame, DataFrame]:
    sheet, fields, order = E.SHEETS[code]
    order_cols = [F.col(c) for c in order] or [F.col(fields[0].column)]
    return E.export_sheet(rows, fields, sheet, path, order_cols, chunk=chunk)


def export_totals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Write the totals report as a workbook; returns the data row as written."""
    out_dir = new_run_dir(spark, "export")
    lines, manifest = _export("totals", R.report_totals(ingest(spark, root).results, start, end), f"{out_dir}/totals")
    lines = lines.checkpoint(eager=True)
    return lines.select(F.lit("Totals").alias("sheet"), F.lit(1).cast("bigint").alias("data_rows"),
                        "total", "total_with_result", "total_review")


def export_totals_by_payment_type(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Write the 42 payment-type counters as a workbook."""
    out_dir = new_run_dir(spark, "export")
    rows = R.report_totals_by_payment_type(ingest(spark, root).results, start, end)
    _, manifest = _export("totals_by_payment_type", rows, f"{out_dir}/totals_by_payment_type")
    manifest = manifest.checkpoint(eager=True)
    return manifest.select(F.lit("TotalsByPaymentType").alias("sheet"), F.col("data_rows"),
                           F.lit(len(E.TOTALS_BY_TYPE_FIELDS)).cast("bigint").alias("cells"))


def _export_lines(spark: SparkSession, code: str, rows: DataFrame, cols: str) -> DataFrame:
    out_dir = new_run_dir(spark, "export")
    lines, _ = _export(code, rows, f"{out_dir}/{code}")
    return pick(lines.checkpoint(eager=True), cols).orderBy("line")


def export_list_totals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Write list totals ordered by list code; one returned row per data row."""
    rows = R.report_list_totals(ingest(spark, root).hits, start, end)
    return _export_lines(spark, "list_totals", rows, "line list_code total_with_list")


def export_list_totals_by_payment_type(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Write list totals by payment type (31 columns) ordered by list code."""
    ing = ingest(spark, root)
    rows = R.report_list_totals_by_payment_type(R.typed_hits(ing.accepted), ing.results, start, end)
    return _export_lines(spark, "list_totals_by_payment_type", rows, "line list_code total_with_list")


def export_subjects(spark: SparkSession, root: str, start=None, end=None, list_codes=None) -> DataFrame:
    """Write the subject report ordered by list code, name and the remaining keys."""
    rows = R.report_subjects(ingest(spark, root).hits, start, end, list_codes)
    return _export_lines(spark, "figurants", rows, "line list_code name_figurant total")


def export_review(spark: SparkSession, root: str, day=DEFAULT_DAY, resolution: str = "review",
                  chunk: int = 100_000) -> DataFrame:
    """Write the day's filtered review rows as numbered, individually complete workbooks."""
    out_dir = new_run_dir(spark, "export")
    rows = V.review_by_resolution(_review(spark, root, day), resolution)
    _, manifest = _export("review", rows, f"{out_dir}/review", chunk=chunk)
    manifest.write.mode("overwrite").parquet(f"{out_dir}/review_manifest")
    m = spark.read.parquet(f"{out_dir}/review_manifest")
    return m.select(F.col("file_number").cast("int"), F.col("data_rows").alias("rows"),
                    F.coalesce("first_line", F.lit(0)).cast("bigint").alias("first_line"),
                    F.coalesce("last_line", F.lit(0)).cast("bigint").alias("last_line")).orderBy("file_number")


def review_export_roundtrip(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, chunk: int = 100_000) -> DataFrame:
    """Write the review workbooks of every day of a period, read them back and compare each cell with its source."""
    path, (first, last) = f"{new_run_dir(spark, 'export')}/review", normalise(start, end)
    rows = V.review_by_resolution(V.review_of(ingest(spark, root).accepted, first, last, extra=True), "all")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.date_sub(F.lit(last), 1))).alias("date"))
    sheet, fields, order = E.SHEETS["review"]
    lines, _ = E.export_sheet(rows, fields, sheet, path, [F.col(c) for c in order], keys=["date"], requests=days, chunk=chunk)
    source = lines.select("date", "line", F.array(*(clean(F.col(f.column)) for f in fields)).alias("source"))
    read = E.read_workbooks(spark, path, fields, sheet, ["date"]).join(source, ["date", "line"], "left")
    return read.select(F.col("date").alias("day"), F.col("file_number").cast("int"), F.col("line").cast("bigint"),
                       *(F.get("cells", F.lit(i)).alias(f.column) for i, f in enumerate(fields)),
                       F.coalesce(F.col("cells") == F.col("source"), F.lit(False)).alias("equal")).orderBy("day", "line")


def export_runs(spark: SparkSession, root: str, runs: DataFrame, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Export the reports of the given runs and put the files on record under out_dir; returns a status per run.

    Runs whose type has no exporter get no file and appear with status
    'unknown_type'; runs with an invalid period are reported with the error.
    """
    from vigil.plans.lifecycle_jobs import stored_facts
    requests = M.requests_of(runs, tables.report_types(spark, root), as_of)
    write_run_files(requests.filter("valid"), stored_facts(spark, root, new_run_dir(spark, "export-facts")), out_dir)
    status = F.when(F.col("report_code").isNull() | ~F.col("report_code").isin(*M.REPORT_CODES), F.lit("unknown_type")) \
        .when(~F.col("valid"), F.lit("error: invalid period")).otherwise(F.lit("created"))
    return requests.select("run_id", "report_code", status.alias("status")).checkpoint(eager=True)


def export_manifest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Export every done run and return the record of all files; a run exported again replaces its files."""
    out_dir = out_dir or new_run_dir(spark, "export-runs")
    runs = tables.report_runs(spark, root).filter(F.col("status") == "done")
    export_runs(spark, root, runs, out_dir, as_of)
    return recorded_files(spark, out_dir).drop("folder").orderBy("run_id", "file_number")


def export_missing_files(spark: SparkSession, root: str, date_from=DEFAULT_START, date_to=DEFAULT_LAST_DAY,
                         as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Export the done runs starting in the inclusive range that have no file on record under out_dir yet."""
    out_dir = out_dir or new_run_dir(spark, "export-missing")
    runs = tables.report_runs(spark, root).filter(
        (F.col("status") == "done") & (F.col("start_date") >= F.lit(date_from).cast("date"))
        & (F.col("start_date") <= F.lit(date_to).cast("date")))
    missing = runs.join(recorded_files(spark, out_dir), F.col("id") == F.col("run_id"), "left_anti").checkpoint(eager=True)
    status = export_runs(spark, root, missing, out_dir, as_of)
    return status.select("run_id", "report_code", "status").orderBy("run_id")


CSV_REPORTS = {
    "report_list_totals": ("list_totals", lambda ing: R.report_list_totals(ing.hits)),
    "report_totals": ("totals", lambda ing: R.report_totals(ing.results)),
    "report_totals_by_payment_type": ("totals_by_payment_type", lambda ing: R.report_totals_by_payment_type(ing.results)),
    "report_list_totals_by_payment_type": (
        "list_totals_by_payment_type", lambda ing: R.report_list_totals_by_payment_type(R.typed_hits(ing.accepted), ing.results)),
    "report_subjects": ("figurants", lambda ing: R.report_subjects(ing.hits)),
    "report_review": ("review", lambda ing: V.review_of(ing.accepted, DEFAULT_DAY)),
}


def export_csv(spark: SparkSession, root: str, report: str = "report_list_totals") -> DataFrame:
    """Write a report as CSV with a header line; returns the rows of the written file as text with line numbers."""
    out_dir = new_run_dir(spark, "export-csv")
    code, build = CSV_REPORTS[report]
    rows = build(ingest(spark, root))
    order = [F.col(c) for c in E.SHEETS[code][2]] or [F.col(rows.columns[0])]
    if code == "figurants":
        order = [F.col("total").desc(), *order]
    return E.export_csv(rows, f"{out_dir}/{code}.csv", order).orderBy("line")
