"""Typed access to JSON held as VARIANT.

Raw messages are parsed once with try_parse_json, which keeps the three
states a typed schema would merge: a missing key (SQL NULL from
try_variant_get), JSON null, and a value of the wrong shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def get(doc: Column, path: str, type_: str = "string") -> Column:
    """Value at `path` cast to `type_`; NULL when missing, JSON null or not castable.

    As text, strings come unquoted and objects or arrays as their JSON.
    """
    return F.try_variant_get(doc, path, type_)


def present(doc: Column, path: str) -> Column:
    """True when the key exists, even when its value is JSON null."""
    return F.try_variant_get(doc, path, "variant").isNotNull()


def array_at(doc: Column, path: str) -> Column:
    """The array at `path` as array<variant>; NULL for anything that is not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def object_at(doc: Column, path: str) -> Column:
    """The object at `path` as map<string, variant>; NULL for anything else."""
    return F.try_variant_get(doc, path, "map<string,variant>")


def present_but_not_array(doc: Column, path: str) -> Column:
    """A key that exists but holds JSON null, a scalar or an object."""
    return present(doc, path) & array_at(doc, path).isNull()


def json_text(doc: Column, path: str) -> Column:
    """The value at `path` serialised as JSON text (strings keep their quotes)."""
    return F.to_json(F.try_variant_get(doc, path, "variant"))
