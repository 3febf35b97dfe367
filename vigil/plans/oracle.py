"""Reference SQL for DuckDB, one file per query under sql/, that states what a query returns.

The SQL reads the landed tables registered as views under their own names
and is independent of the Spark code: it is used to check the jobs.
Queries over the two topics share the prefix in _kept_messages.sql; queries
over the ingested facts share the statement of the ingest in _facts.sql;
queries over the raw responses share the hit rules in _response_hits.sql.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PAIRING_PREFIX = "_kept_messages.sql"
PAIRING_QUERIES = ()
FACTS_PREFIX = "_facts.sql"
FACTS_QUERIES = ("report_totals", "totals_any_bypass", "report_list_totals", "report_subjects", "payments_per_list",
                 "resolution_counts", "payment_types", "hit_count_distribution", "match_count_distribution",
                 "scan_period", "explode_matches", "explode_hits", "flatten_results", "dead_letters",
                 "report_review", "error_counts", "error_rate", "report_totals_by_payment_type", "dedupe_review",
                 "top_subjects", "ingest_volume", "daily_inventory", "payments_on_lists", "validate_envelopes",
                 "review_by_resolution", "page_report", "unpack_batches", "select_for_replay", "find_payment",
                 "subjects_from_raw", "sanitize_text", "find_bad_characters", "search_review", "check_xml_batches",
                 "review_from_raw")
RESPONSE_HITS_PREFIX = "_response_hits.sql"
RESPONSE_HITS_QUERIES = ("classify_hits", "extract_exclusions", "classify_payments", "flag_bypass",
                         "collect_list_codes")
LIST_PAYMENT = "_list_payment.sql"
LIST_PAYMENT_QUERIES = ("report_list_totals_by_payment_type", "list_payment_rollup", "allow_rate_by_payment_type")


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    prefix = (SQL_DIR / PAIRING_PREFIX).read_text()
    facts = (SQL_DIR / FACTS_PREFIX).read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        body = path.read_text()
        if path.stem in PAIRING_QUERIES:
            body = prefix + body
        elif path.stem in FACTS_QUERIES:
            body = facts + body
        elif path.stem in RESPONSE_HITS_QUERIES:
            body = (SQL_DIR / RESPONSE_HITS_PREFIX).read_text() + body
        elif path.stem in LIST_PAYMENT_QUERIES:
            body = facts + (SQL_DIR / LIST_PAYMENT).read_text() + body
        out[path.stem] = body
    return out
