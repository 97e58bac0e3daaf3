"""Typed access to the schemaless JSON payloads.

Payloads are parsed once into Spark's VARIANT type. Field types vary between
senders (``height`` is a number in one payload and a digit string in another),
so every accessor checks the JSON type of the value it reads instead of
coercing: a quoted ``"7"`` is not a JSON integer, ``7.6`` is not ``7`` and
``true`` is not ``1``. A value of the wrong type reads as null.

All helpers return Columns and stay inside the JVM; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string anchors: Java's ``$`` would also match before a final newline.
DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(text: Column | str) -> Column:
    """Parse JSON text to VARIANT; text that is not JSON becomes null."""
    return F.try_parse_json(_col(text))


def json_at(v: Column | str, path: str) -> Column:
    """The VARIANT value at ``path`` (``$.a.b``), null when absent."""
    return F.try_variant_get(_col(v), path, "variant")


def json_kind(v: Column | str, path: str) -> Column:
    """JSON type name at ``path``: STRING, BIGINT, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID, DECIMAL(..), DOUBLE."""
    return F.schema_of_variant(json_at(v, path))


def is_object(v: Column | str, path: str) -> Column:
    return json_kind(v, path).startswith("OBJECT")


def json_text(v: Column | str, path: str) -> Column:
    """The value as text, like PostgreSQL's ``->>``: strings unquoted, others as JSON."""
    return F.try_variant_get(_col(v), path, "string")


def json_string(v: Column | str, path: str) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_kind(v, path) == "STRING", json_text(v, path))


def json_long(v: Column | str, path: str) -> Column:
    """The value when it is a JSON integer within 64 bits, else null."""
    return F.when(json_kind(v, path) == "BIGINT", F.try_variant_get(_col(v), path, "bigint"))


def json_bool(v: Column | str, path: str) -> Column:
    """The value when it is a JSON boolean, else null."""
    return F.when(json_kind(v, path) == "BOOLEAN", F.try_variant_get(_col(v), path, "boolean"))


def text_to_long(text: Column, pattern: str) -> Column:
    """``text`` as a long when it matches ``pattern`` and fits in 64 bits."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def json_long_or_digits(v: Column | str, path: str) -> Column:
    """A JSON integer, or a string of decimal digits, as a long."""
    return F.coalesce(json_long(v, path), text_to_long(json_string(v, path), DIGITS))


def json_signed_digits(v: Column | str, path: str) -> Column:
    """A JSON string of an optional sign and digits within 64 bits, as a long.

    Numbers, spaces, units and fractions give null.
    """
    return text_to_long(json_string(v, path), SIGNED_DIGITS)


def json_number_or_signed_digits(v: Column | str, path: str) -> Column:
    """A JSON number, or a string of an optional sign and digits, as a double."""
    kind = json_kind(v, path)
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    text = json_string(v, path)
    return (
        F.when(number, F.try_variant_get(_col(v), path, "double"))
        .when(text.rlike(SIGNED_DIGITS), text.try_cast("double"))
    )


def json_decimal_like(v: Column | str, path: str, target: str = "decimal(38,9)") -> Column:
    """A JSON number, or a string holding a decimal number, as ``target``."""
    kind = json_kind(v, path)
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    text = json_string(v, path)
    return (
        F.when(number, F.try_variant_get(_col(v), path, target))
        .when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(target))
    )


def may_contain(text: Column | str, *needles: str) -> Column:
    """Cheap test on the raw payload text, run before parsing.

    True when any needle occurs, or when the text has a backslash (an escape
    could spell a needle in another way). A row that fails cannot hold any
    needle as a decoded JSON string, so filtering on it never drops a match.
    """
    t = _col(text)
    cond = t.contains("\\")
    for needle in needles:
        cond = cond | t.contains(needle)
    return cond


def peer_label(name: Column | str, peer_id: Column | str) -> Column:
    """Display label ``name (first6...last6)``; a null name is written 'null'."""
    pid = _col(peer_id)
    return F.concat(
        F.coalesce(_col(name), F.lit("null")),
        F.lit(" ("),
        F.substring(pid, 1, 6),
        F.lit("..."),
        F.substring(pid, -6, 6),
        F.lit(")"),
    )
