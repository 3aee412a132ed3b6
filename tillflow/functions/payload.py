"""Typing JSON payloads and converting the change log's clocks.

Payloads arrive as JSON object text.  They are parsed into Spark's
``VARIANT`` type, which keeps numbers as exact decimals (no detour through
double), and fields are extracted with ``variant_get``.  Everything here is
a built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse(text: Column | str) -> Column:
    """Strict parse of JSON text into a VARIANT; malformed text fails the job."""
    return F.parse_json(text if isinstance(text, Column) else F.col(text))


def try_parse(text: Column | str) -> Column:
    """Lenient parse: malformed JSON text gives NULL."""
    return F.try_parse_json(text if isinstance(text, Column) else F.col(text))


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(payload: Column, key: str, type_: str, strict: bool = True) -> Column:
    """Case-sensitive field cast to ``type_``.

    A missing key or JSON null gives NULL.  A value that cannot be cast fails
    the job when ``strict``; otherwise it gives NULL.  Only JSON ``true`` and
    ``false`` are booleans: text and numbers that a cast would accept are not.
    """
    get = F.variant_get if strict else F.try_variant_get
    if type_ == "boolean":
        value = F.variant_get(payload, _path(key), "variant")
        wrong = F.raise_error(F.concat(F.lit(f"{key} is not a boolean: "), F.to_json(value))) if strict else F.lit(None)
        known = value.isNull() | F.schema_of_variant(value).isin("BOOLEAN", "VOID")
        return F.when(known, get(payload, _path(key), type_)).otherwise(wrong.cast("boolean"))
    return get(payload, _path(key), type_)


def _ci_value(payload: Column, key: str) -> Column:
    """The VARIANT value of the first key equal to ``key`` ignoring case."""
    lowered = key.lower()
    entries = F.map_filter(
        payload.cast("map<string,variant>"), lambda k, _v: F.lower(k) == F.lit(lowered)
    )
    return F.try_element_at(F.map_values(entries), F.lit(1))


def field_ci(payload: Column, key: str, type_: str, strict: bool = True) -> Column:
    """Field matched in any letter case, the exact spelling first.

    The case-insensitive lookup only runs when the exact key gives NULL, since
    ``coalesce`` short-circuits.
    """
    get = F.variant_get if strict else F.try_variant_get
    return F.coalesce(field(payload, key, type_, strict), get(_ci_value(payload, key), "$", type_))


def has_field_ci(payload: Column, key: str) -> Column:
    """True when some key equal to ``key`` ignoring case holds a non-null value."""
    exact = F.variant_get(payload, _path(key), "variant")
    value = F.coalesce(exact, _ci_value(payload, key))
    return value.isNotNull() & ~F.is_variant_null(value)


def has_field(payload: Column, key: str) -> Column:
    """True when ``key`` (exact case) holds a non-null value."""
    value = F.variant_get(payload, _path(key), "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def ntz_literal(ts: dt.datetime) -> Column:
    """A zone-less timestamp literal.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it (a ``datetime`` passed to ``lit`` is a zoned timestamp).
    """
    return F.expr(f"TIMESTAMP_NTZ'{ts.isoformat(sep=' ')}'")


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds as a zone-less timestamp (no session time zone involved)."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))


def hour_of(ts: Column) -> Column:
    """Truncate a zone-less timestamp to its hour, independent of the session zone."""
    midnight = F.to_date(ts).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(ts), midnight)


def day_of(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)
