"""Work on whole JSON documents of any shape: the profile of their fields, and copies without personal data.

Documents nest to any depth, which column expressions can't follow, so each one is
walked in Python, in Arrow batches. Only counts per field leave the tasks of a profile.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys whose texts tell who pays whom, and for what.
PERSONAL_KEYS = frozenset((
    "clientId", "payerInn", "payerName", "payerAccountNumber", "receiverInn", "receiverName", "receiverAccountNumber",
    "accountDebet", "accountCredit", "paymentPurpose", "paymentValue", "phrasesToExclude",
))
PLACE = ("msg_partition", "msg_offset")
FIELD_COUNTS = "path string, type string, messages long, occurrences long, max_length int, first_seen long, last_seen long"


class Number(str):
    """A number as it is written, so that no digit is lost."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def read_document(text: str | None):
    """The parsed document, with numbers as Number; ValueError if the text isn't JSON."""
    try:
        return json.loads(text or "", parse_int=Number, parse_float=Number, parse_constant=_no_constant)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def _type_of(value) -> str:
    for kind, name in ((dict, "object"), (list, "array"), (Number, "number"), (str, "string"), (bool, "boolean")):
        if isinstance(value, kind):
            return name
    return "null"


def fields_of(text: str | None) -> Iterator[tuple[str, str, int | None]]:
    """(path, type, length of a string) of the document and everything in it."""
    try:
        todo = [("$", read_document(text))]
    except ValueError:
        yield "$", "invalid", None
        return
    while todo:
        path, value = todo.pop()
        kind = _type_of(value)
        yield path, kind, len(value) if kind == "string" else None
        if kind == "object":
            todo += [(f"{path}.{key}", child) for key, child in value.items()]
        elif kind == "array":
            todo += [(f"{path}[]", child) for child in value]


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts per path and type of each Arrow batch."""
    for batch in batches:
        counts: dict[tuple[str, str], list] = {}
        for value, seen in zip(batch["value"], batch["seen"]):
            new = set()
            for path, kind, length in fields_of(value):
                count = counts.setdefault((path, kind), [0, 0, None, seen, seen])
                count[1] += 1
                if length is not None:
                    count[2] = max(length, count[2] or 0)
                new.add((path, kind))
            for field in new:
                count = counts[field]
                count[0], count[3], count[4] = count[0] + 1, min(count[3], seen), max(count[4], seen)
        # A lone surrogate in a key has no UTF-8 form and is shown as '?'.
        rows = [(path.encode("utf-8", "replace").decode(), kind, *count) for (path, kind), count in counts.items()]
        out = pd.DataFrame(rows, columns=["path", "type", "messages", "occurrences", "max_length", "first_seen", "last_seen"])
        yield out.astype({"max_length": "Int32"})


def profile_documents(messages: DataFrame) -> DataFrame:
    """Per path and type in the values of a topic: messages, occurrences, longest string, first and last time.

    Messages read twice (equal partition and offset) count once. A value that isn't
    JSON counts as type 'invalid' of path '$'. No messages give no rows.
    """
    once = messages.dropDuplicates(PLACE).select("value", F.unix_micros("msg_ts").alias("seen"))
    return once.mapInPandas(_count_fields, FIELD_COUNTS).groupBy("path", "type").agg(
        F.sum("messages").alias("messages"), F.sum("occurrences").alias("occurrences"), F.max("max_length").alias("max_length"),
        F.timestamp_micros(F.min("first_seen")).alias("first_seen"), F.timestamp_micros(F.max("last_seen")).alias("last_seen"))


def _write(value, replace: Callable[[str], str], hidden: bool = False) -> str:
    """The document as JSON, with every text under a personal key replaced."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_write(v, replace, hidden or k in PERSONAL_KEYS)}"
                              for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_write(v, replace, hidden) for v in value) + "]"
    if isinstance(value, Number):
        return str(value)
    return json.dumps(replace(value) if hidden and isinstance(value, str) else value, ensure_ascii=False)


def replacement(text: str, secret: str) -> str:
    """The text that stands for `text`: the same for the same secret, and not to be traced back without it."""
    return text and hmac.new(secret.encode(), text.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()


def mask_document(text: str | None, secret: str) -> str:
    """The document with personal texts replaced; '' if it isn't JSON, as it could hold anything."""
    try:
        masked = _write(read_document(text), lambda t: replacement(t, secret))
    except (ValueError, RecursionError):
        return ""
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", masked)


def _masked(column: str, mask: Callable[[str, str], str], secret: str) -> Column:
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: mask(text, secret))
    return masked(column)


def mask_messages(messages: DataFrame, secret: str, mask_key: bool) -> DataFrame:
    """The messages of a topic with personal texts replaced in `value` and, if asked for, in `msg_key`; a null key stays."""
    masked = messages.withColumn("value", _masked("value", mask_document, secret))
    if not mask_key:
        return masked
    return masked.withColumn("msg_key", F.when(F.col("msg_key").isNotNull(), _masked("msg_key", lambda t, s: t and replacement(t, s), secret)))
