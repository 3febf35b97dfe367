"""DataFrame operators: ingest, reports, review, exports, lifecycle, history."""
