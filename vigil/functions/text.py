"""Text clean-up for XML export and detection of control characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are neither printable nor whitespace (Unicode-aware, so
# Cyrillic stays), plus vertical tab and form feed, which count as
# whitespace but are not allowed in XML 1.0.
UNPRINTABLE = r"(?U)[^\p{Print}\s]|[\x{0B}\x{0C}]"
LINE_BREAKS = r"[\r\n\t]+"
# XML special characters and their entities; the ampersand goes first.
XML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"))
# Code points below 32 that XML 1.0 forbids (all but tab, LF and CR).
CONTROL_CHARS = r"[\x{00}-\x{08}\x{0B}\x{0C}\x{0E}-\x{1F}]"


def clean(col: Column) -> Column:
    """Null to '', drop unprintable characters, fold line-break runs to a space."""
    text = F.regexp_replace(F.coalesce(col.cast("string"), F.lit("")), UNPRINTABLE, "")
    return F.regexp_replace(text, LINE_BREAKS, " ")


def unescape(text: Column) -> Column:
    """Text with the entities of XML_ESCAPES resolved."""
    for char, entity in reversed(XML_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def sanitize(col: Column) -> Column:
    """The cleaned text with XML characters escaped."""
    text = clean(col)
    for char, entity in XML_ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def control_codes(col: Column) -> Column:
    """Code points of the forbidden control characters in col, in order with repeats, joined by ','."""
    found = F.regexp_extract_all(col, F.lit("(" + CONTROL_CHARS + ")"), 1)
    return F.array_join(F.transform(found, lambda c: F.ascii(c).cast("string")), ",")


def has_control(col: Column) -> Column:
    return col.rlike(CONTROL_CHARS)


def xml_text_error(col: Column) -> Column:
    """Why a text would not be well-formed element content, or NULL when it would be."""
    return (
        F.when(col.rlike(CONTROL_CHARS), F.concat(F.lit("illegal character code "),
                                                  F.element_at(F.split(control_codes(col), ","), 1)))
        .when(col.contains("<"), F.lit("unescaped '<'"))
        .when(col.rlike(r"&(?!(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"), F.lit("unescaped '&'"))
        .when(col.contains("]]>"), F.lit("']]>' in text"))
    )
