"""A plain-Python statement of the ingest rules, used to check the Spark jobs row by row.

It walks each batch with the json module, one envelope at a time, and is
meant for small inputs only.
"""

from __future__ import annotations

import datetime as dt
import json
import re

DECIMAL = re.compile(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity))\s*$")
INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")
MISSING = object()


def _last_wins(pairs):
    return dict(pairs)


def loads(text):
    try:
        return json.loads(text, object_pairs_hook=_last_wins)
    except (TypeError, ValueError):
        return MISSING


def text_of(value):
    """A JSON value as text: strings unquoted, other values as compact JSON, null as None."""
    if value is None or value is MISSING:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def timestamp(text):
    if text is None:
        return None
    try:
        value = dt.datetime.fromisoformat(text.strip().replace(" ", "T"))
    except ValueError:
        return None
    micros = value.microsecond
    rounded = value.replace(microsecond=0) + dt.timedelta(milliseconds=(micros + 500) // 1000)
    return rounded.replace(tzinfo=None)


def hit_resolution(h):
    group = h.get("presidentGroup")
    group = "none" if group is None else text_of(group)
    auto = text_of(h.get("autoLogin")) == "true"
    excl = h.get("searchCheckResultsExclusionList")
    excluded = isinstance(excl, dict) and len(excl) > 0
    if group in ("full", "none") and not auto and not excluded:
        return "review"
    if group in ("part", "full", "none"):
        return "allow"
    return "unknown"


def bypassed(h):
    b = text_of(h.get("bypassName"))
    return b is not None and b != ""


def payment_resolution(hits):
    if not hits:
        return "empty"
    if all(bypassed(h) for h in hits):
        return "bypass"
    active = {hit_resolution(h) for h in hits if not bypassed(h)}
    for word in ("deny", "review", "allow"):
        if word in active:
            return word
    return "empty"


def check(env, index):
    """(error_code, output document, input document) of one envelope."""
    fields = {k: text_of(env.get(k, MISSING)) for k in ("input_timestamp", "output_timestamp", "input_json",
                                                        "output_json")}
    for name, value in fields.items():
        if value is None:
            return "PARAM_NULL", None, None
    if timestamp(fields["input_timestamp"]) is None or timestamp(fields["output_timestamp"]) is None:
        return "22007", None, None
    for key in ("input_kafka_partition", "input_kafka_offset"):
        t = text_of(env.get(key))
        if t is not None and not INTEGER.match(t):
            return "22P02", None, None
    out = loads(fields["output_json"])
    inp = loads(fields["input_json"])
    if out is MISSING:
        return "22023", None, None
    hits = out.get("searchCheckResultKCKH", []) if isinstance(out, dict) else []
    if not isinstance(hits, list):
        return "22023", out, inp
    hits = [h if isinstance(h, dict) else {} for h in hits]
    pay = (inp.get("paymentInfo") if isinstance(inp, dict) else None) or {}
    pay = pay if isinstance(pay, dict) else {}
    amount = text_of(pay.get("amount"))
    if amount is not None and not DECIMAL.match(amount):
        return "22P02", out, inp
    if any(text_of(h.get("autoLogin")) not in (None, "true", "false") for h in hits):
        return "22P02", out, inp
    header = out.get("headerInfo") if isinstance(out, dict) else None
    corr = text_of(header.get("corrId")) if isinstance(header, dict) else None
    ptype = text_of(pay.get("paymentType"))
    if (corr is not None and len(corr) > 100) or (ptype is not None and len(ptype) > 20):
        return "22001", out, inp
    if corr is None or ptype is None:
        return "23502", out, inp
    for h in hits:
        excl = h.get("searchCheckResultsExclusionList")
        if isinstance(excl, dict) and "phrasesToExclude" in excl and not isinstance(excl["phrasesToExclude"], list):
            return "22023", out, inp
        if "match" in h and not isinstance(h["match"], list):
            return "22023", out, inp
    for h in hits:
        for m in h.get("match") or []:
            alg = text_of(m.get("algorithm")) if isinstance(m, dict) else None
            if alg is not None and len(alg) > 100:
                return "22001", out, inp
    return None, out, inp


def ingest(batches):
    """batches: iterable of (batch_id, received_at, body). Returns (results, rejected) dicts by result_id."""
    latest = {}
    for batch_id, received_at, body in batches:
        key = (received_at, body or "")
        if batch_id not in latest or key > latest[batch_id][0]:
            latest[batch_id] = (key, body)
    results, rejected = {}, {}
    for batch_id, (_, body) in latest.items():
        arr = loads(body) if body is not None else MISSING
        if not isinstance(arr, list) or not arr or not isinstance(arr[0], dict) or arr[0].get("input_timestamp") is None:
            continue
        for i, env in enumerate(arr, start=1):
            rid = f"{batch_id}:{i}"
            env = env if isinstance(env, dict) else {}
            code, out, inp = check(env, i)
            if code:
                rejected[rid] = code
                continue
            hits = out.get("searchCheckResultKCKH", [])
            codes = sorted({text_of(h.get("listCode")) for h in hits if text_of(h.get("listCode")) is not None})
            results[rid] = {
                "resolution": payment_resolution(hits),
                "has_bypass": "empty" if not hits else ("yes" if any(bypassed(h) for h in hits) else "no"),
                "list_codes": codes,
                "date": timestamp(text_of(env["output_timestamp"])).date(),
                "hits": [hit_resolution(h) for h in hits],
                "matches": sum(len(h.get("match") or []) for h in hits),
            }
    return results, rejected
