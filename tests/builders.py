"""Builders of small, made-up screening messages and batches for tests.

Every name, id, account and amount here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

PAYMENT_TYPES = ("Входящий", "Исходящий", "Транзитный", "Межфилиальный", "Внутрифилиальный")


def hit(group="none", auto=False, exclusion=None, bypass=None, list_code="L1", name="SUBJECT ONE", matches=1,
        **extra):
    h = {"listCode": list_code, "nameFigurant": name}
    if group is not None:
        h["presidentGroup"] = group
    if auto is not None:
        h["autoLogin"] = auto
    if exclusion is not None:
        h["searchCheckResultsExclusionList"] = exclusion
    if bypass is not None:
        h["bypassName"] = bypass
    if matches is not None:
        h["match"] = [{"algorithm": "exact", "value": name, "paymentField": "payerName", "paymentValue": "PAYER"}
                      for _ in range(matches)] if isinstance(matches, int) else matches
    h.update(extra)
    return h


def response(hits=None, corr_id="C1", drop_hits=False):
    doc = {"headerInfo": {"requestId": "R1", "corrId": corr_id}, "errors": []}
    if not drop_hits:
        doc["searchCheckResultKCKH"] = [] if hits is None else hits
    return doc


def payment(corr_id="C1", payment_type="Входящий", amount="100.50", **info):
    pay = {"paymentType": payment_type, "paymentId": "P1", "paymentPurpose": "invoice 1", "amount": amount}
    pay.update(info)
    if payment_type is None:
        del pay["paymentType"]
    if amount is None:
        del pay["amount"]
    return {"headerInfo": {"corrId": corr_id}, "paymentInfo": pay,
            "payerInfo": {"payerInn": "7700000001", "payerName": "PAYER",
                          "payerAccountInfo": {"payerAccountNumber": "40702810000000000001"}},
            "receiverInfo": {"receiverInn": "7700000002", "receiverName": "RECEIVER"}}


def envelope(out=None, inp=None, ts="2025-03-10T10:00:00.000", out_ts="2025-03-10T10:00:01.000", partition=1,
             offset=100, **override):
    env = {"input_timestamp": ts, "output_timestamp": out_ts, "input_json": inp if inp is not None else payment(),
           "output_json": out if out is not None else response(), "input_kafka_partition": partition,
           "input_kafka_offset": offset, "input_kafka_headers": [{"key": "k", "value": "v"}],
           "output_kafka_headers": {}}
    env.update(override)
    return {key: value for key, value in env.items() if value is not MISSING}


MISSING = object()


def batches_df(spark, batches):
    """batches: list of (batch_id, body) where body is a list of envelopes or raw text."""
    rows = []
    for i, (batch_id, body) in enumerate(batches):
        text = body if isinstance(body, str) or body is None else json.dumps(body, ensure_ascii=False)
        rows.append((batch_id, dt.datetime(2025, 3, 10, 12, 0, i), text))
    return spark.createDataFrame(rows, "batch_id bigint, received_at timestamp, body string")
