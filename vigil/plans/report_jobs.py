"""Named jobs for the reports, the review and the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import exclusions as X
from vigil.operators import reports as R
from vigil.operators import review as V
from vigil.plans.common import DEFAULT_AS_OF, DEFAULT_DAY, DEFAULT_END, DEFAULT_START, ingest, pick


def report_totals(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Payment counters by resolution for a period."""
    return R.report_totals(ingest(spark, root).results, start, end)


def report_totals_by_payment_type(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The 42 payment counters, overall and per payment type."""
    return R.report_totals_by_payment_type(ingest(spark, root).results, start, end)


def report_list_totals(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per list code: distinct payments and hit counters."""
    return R.report_list_totals(ingest(spark, root).hits, start, end)


def report_list_totals_by_payment_type(spark: SparkSession, root: str, start=DEFAULT_START,
                                       end=DEFAULT_END) -> DataFrame:
    """Per list code: the six list measures overall and per payment type."""
    ing = ingest(spark, root)
    return R.report_list_totals_by_payment_type(R.typed_hits(ing.accepted), ing.results, start, end)


def report_subjects(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                    list_codes=None) -> DataFrame:
    """Hit counters per listed subject, largest first."""
    return R.report_subjects(ingest(spark, root).hits, start, end, list_codes)


def subjects_from_raw(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The older subject report from raw hit JSON."""
    return R.subjects_from_raw(ingest(spark, root).hits, start, end)


def totals_any_bypass(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Payment totals with bypass meaning any bypassed hit."""
    return R.totals_any_bypass(ingest(spark, root).results, start, end)


def payments_per_list(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Payments per list code and payment type from stored list codes."""
    return R.payments_per_list(ingest(spark, root).results, start, end)


def resolution_counts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Payments per resolution on one day."""
    return R.resolution_counts(ingest(spark, root).results, day)


def payment_types(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Distinct payment types of one day."""
    return R.payment_types(ingest(spark, root).results, day)


def list_payment_rollup(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """List-by-payment-type measures with list subtotals and a grand total."""
    ing = ingest(spark, root)
    return R.list_payment_rollup(R.typed_hits(ing.accepted), ing.results, start, end)


def allow_rate_by_payment_type(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Hit measures per payment type with the allow share and a total row."""
    ing = ingest(spark, root)
    return R.allow_rate_by_payment_type(R.typed_hits(ing.accepted), ing.results, start, end)


def ingest_volume(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Payments stored today, this week and this month."""
    return R.ingest_volume(ingest(spark, root).results, as_of)


def find_payment(spark: SparkSession, root: str, corr_id: str | None = None, as_of=DEFAULT_AS_OF,
                 days: int = 7) -> DataFrame:
    """Recent results for one correlation id, newest first.

    Without an id, the id of the latest result before as_of is looked up.
    """
    results = ingest(spark, root).results
    if corr_id is None:
        row = results.filter(results.output_timestamp < as_of).orderBy(
            results.output_timestamp.desc(), results.result_id).select("corr_id").first()
        corr_id = row[0] if row else ""
    return pick(R.find_payment(results, corr_id, as_of, days),
                "result_id corr_id output_timestamp resolution list_codes")


def payments_on_lists(spark: SparkSession, root: str, codes=("4201", "2002"), as_of=DEFAULT_AS_OF,
                      days: int = 30) -> DataFrame:
    """Payments of the last days that hit any of the given lists."""
    return pick(R.payments_on_lists(ingest(spark, root).results, list(codes), as_of, days),
                "result_id corr_id list_codes")


def _review(spark: SparkSession, root: str, day, end=None, extra: bool = False) -> DataFrame:
    ing = ingest(spark, root)
    return V.review_of(ing.accepted, day, end, extra=extra)


def report_review(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Match-level review rows of a day."""
    return _review(spark, root, day)


def review_by_resolution(spark: SparkSession, root: str, day=DEFAULT_DAY, resolution: str = "review") -> DataFrame:
    """Review rows of a day filtered on the payment resolution."""
    return V.review_by_resolution(_review(spark, root, day), resolution)


def review_from_raw(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Review fields of a day read from the raw JSON."""
    ing = ingest(spark, root)
    return V.review_from_raw(ing.accepted, day)


def dedupe_review(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Duplicate review rows per business key over a period."""
    return V.dedupe_review(_review(spark, root, start, end))


def search_review(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, account_prefix=None,
                  after=None, match_value=None, receiver_name=None) -> DataFrame:
    """Drill-down over the review rows of a period, newest first."""
    rows = V.search_review(_review(spark, root, start, end, extra=True), account_prefix, after, match_value,
                           receiver_name)
    return pick(rows, "match_id corr_id message_timestamp match_value receiver_name")


def page_report(spark: SparkSession, root: str, day=DEFAULT_DAY, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of the day's review rows with the total and a more-rows flag."""
    rows = V.review_by_resolution(_review(spark, root, day), "all")
    return pick(V.page_report(rows, limit, offset), "match_id message_timestamp corr_id total_records has_more")


def top_subjects(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Listed subjects with the most matches in the seven days before as_of."""
    ing = ingest(spark, root)
    return V.top_subjects(ing.accepted, as_of, k)


def rule_impact(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose decision rests on one bypass rule or exclusion list, per rule."""
    return R.rule_impact(ingest(spark, root).accepted)


def plan_exclusions(spark: SparkSession, root: str, target: float = 0.5) -> DataFrame:
    """Subjects to exclude, in order, until at most `target` of the payments in review still need it."""
    return X.plan_exclusions(ingest(spark, root).accepted, target).orderBy("step")
