"""Typed, case-sensitive reads of JSON values held as VARIANT, with strict validity checks.

``try_variant_get`` alone coerces (``1.5`` read as a long gives ``1``, ``true``
read as a double gives ``1.0``), so each getter first checks the JSON type
with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_TYPES = ("FLOAT", "DOUBLE")
#: Text that states a number; a cast alone also takes suffixes such as ``12d``.
NUMERIC = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin(*INTEGER_TYPES, *FLOAT_TYPES) | t.startswith("DECIMAL")


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_boolean(v: Column) -> Column:
    return F.when(json_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def json_double(v: Column, allow_string: bool = False) -> Column:
    """A JSON number (or, with ``allow_string``, a numeric string) as a double, else NULL."""
    ok = is_number(v)
    if allow_string:
        ok = ok | ((json_type(v) == "STRING") & F.try_variant_get(v, "$", "string").rlike(NUMERIC))
    return F.when(ok, F.try_variant_get(v, "$", "double"))


def json_integer(v: Column, allow_string: bool = False, as_type: str = "bigint") -> Column:
    """An integral JSON number as ``as_type`` (12.0 and 1.2e3 count; 12.5 does not), else NULL.

    With ``allow_string`` a string of decimal digits also counts.
    """
    t = json_type(v)
    d = F.try_variant_get(v, "$", "double")
    integral = (
        t.isin(*INTEGER_TYPES)
        | (t.startswith("DECIMAL") & t.endswith(",0)"))
        | (t.isin(*FLOAT_TYPES) & (d == F.floor(d)))
    )
    value = F.when(integral, F.try_variant_get(v, "$", as_type))
    if allow_string:
        s = F.try_variant_get(v, "$", "string")
        value = F.when(
            t == "STRING",
            F.when(s.rlike(r"^[+-]?[0-9]+$"), F.try_variant_get(v, "$", as_type)),
        ).otherwise(value)
    return value


def decoded_text(raw: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else NULL."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def raw_base64(raw: Column) -> Column:
    """Standard base64 with padding and no line breaks; '' for NULL bytes."""
    return F.coalesce(F.regexp_replace(F.base64(raw), r"[\r\n]", ""), F.lit(""))


def iso_utc_now() -> Column:
    """The current time as ISO-8601 text in UTC."""
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
