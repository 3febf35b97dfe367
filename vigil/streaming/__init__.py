"""Pairing of the payment and response topics, stream ingest and pipeline metrics."""
