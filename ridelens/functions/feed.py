"""Column expressions that read fields out of raw trip JSON lines.

Each line is parsed once into a ``VARIANT`` with ``try_parse_json``; fields
are then read by name. The variant keeps each value's JSON type, so a quoted
number can be told from a number and an absent key from an explicit null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number written in plain decimal or exponent notation.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Accepted trip start times: date, blank or T, time, then optionally Z or an
# offset, which is ignored so the wall-clock time is kept.
TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?$"

def parsed(line: Column) -> Column:
    """The line as a ``VARIANT``, or null when it is not valid JSON."""
    return F.try_parse_json(line)


def is_blank(line: Column) -> Column:
    """Empty or white-space-only text, tabs included (and a null line)."""
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


def is_object_line(line: Column, value: Column) -> Column:
    """Whether the line is exactly one JSON object.

    The parser stops after the first complete value. So the line is also read as
    the only element of an array and as the first of two object fields: whatever
    follows the object breaks one of the two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    framed = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit(',"_end":true}')))
    return F.coalesce(
        value.isNotNull()
        & F.schema_of_variant(value).startswith("OBJECT")
        & F.schema_of_variant(listed).startswith("ARRAY")
        & F.try_variant_get(listed, "$[1]", "variant").isNull()
        & F.coalesce(F.try_variant_get(framed, "$._end", "boolean"), F.lit(False)),
        F.lit(False),
    )


def field(value: Column, name: str) -> Column:
    """The field as a ``VARIANT``: SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def field_type(value: Column, name: str) -> Column:
    """The JSON type name of a present, non-null field (``STRING``, ``BIGINT``, ...)."""
    return F.schema_of_variant(field(value, name))


def is_absent(value: Column, name: str) -> Column:
    return field(value, name).isNull()


def is_missing(value: Column, name: str) -> Column:
    """Absent or JSON null."""
    f = field(value, name)
    return f.isNull() | F.is_variant_null(f)


def is_string(value: Column, name: str) -> Column:
    return F.coalesce(field_type(value, name) == F.lit("STRING"), F.lit(False))


def is_number(value: Column, name: str) -> Column:
    t = field_type(value, name)
    return F.coalesce(
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
        F.lit(False),
    )


def text_value(value: Column, name: str) -> Column:
    """A string exactly as written, or a number as its decimal text; else null."""
    as_text = F.try_variant_get(value, f"$.{name}", "string")
    return F.when(is_string(value, name) | is_number(value, name), as_text)


def quoted_number(value: Column, name: str) -> Column:
    """Whether the field is a string holding only a number."""
    s = F.try_variant_get(value, f"$.{name}", "string")
    return is_string(value, name) & F.coalesce(s.rlike(NUMBER_PATTERN), F.lit(False))


def duration_value(value: Column, name: str = "duration_sec") -> Column:
    """A JSON number, or a string holding only a number, as ``DOUBLE``; else null."""
    as_double = F.try_variant_get(value, f"$.{name}", "double")
    return F.when(is_number(value, name) | quoted_number(value, name), as_double)


def wall_clock(text: Column) -> Column:
    """Parse an accepted start time to ``TIMESTAMP_NTZ``, dropping any zone suffix."""
    m = F.regexp_extract(text, TIMESTAMP_PATTERN, 1)
    t = F.regexp_extract(text, TIMESTAMP_PATTERN, 2)
    ok = F.coalesce(text.rlike(TIMESTAMP_PATTERN), F.lit(False))
    return F.when(ok, F.concat_ws(" ", m, t).try_cast("timestamp_ntz"))


def timestamp_value(value: Column, name: str = "start_timestamp") -> Column:
    """The field parsed by ``wall_clock`` when it is a string; else null."""
    s = F.try_variant_get(value, f"$.{name}", "string")
    return F.when(is_string(value, name), wall_clock(s))
