"""Column expressions for reading fields out of JSON text.

Frames and topic values are parsed once into a VARIANT with ``try_parse_json``,
which accepts only standard JSON (no ``NaN`` tokens, no single quotes, no
duplicate names).  Each field is then classified by its JSON kind so the
validation rules can tell a quoted number from a number, a JSON ``null`` from a
missing key, and a scalar from an object or array.  Everything stays inside
the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant whitespace, allowed before and after the top-level value.
JSON_WHITESPACE = " \t\n\r"

# Text of a number inside a JSON string: decimal digits with an optional
# fraction and exponent, or NaN / Infinity, with an optional sign.
NUMERIC_TEXT_PATTERN = (
    r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|NaN|Infinity)$"
)

# Whatever lies between two numbers of a JSON text, whole strings included, then the next number.
# The groups never give back what they took, so long texts need no deep recursion.
NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Text put after a value to see that the value ends where the text does.
END_MARK = "end-of-text-7f3a9c1e5b"

# Kinds reported by json_kind.
MISSING = "missing"
NULL = "null"
STRING = "string"
NUMBER = "number"
BOOLEAN = "boolean"
STRUCTURED = "structured"


def _marked_pair(text: Column) -> Column:
    """VARIANT of an array of ``text`` and a fixed mark; NULL if the text is no object.

    ``try_parse_json`` stops after the first value and ignores what follows, so
    the mark is the second element only if nothing stands between them.
    """
    trimmed = F.trim(text, F.lit(JSON_WHITESPACE))
    looks_like_object = trimmed.startswith("{") & trimmed.endswith("}")
    return F.when(looks_like_object, F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))))


def _is_whole(pair: Column) -> Column:
    return F.coalesce(F.try_variant_get(pair, "$[1]", "string") == END_MARK, F.lit(False))


def parse_json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one standard JSON object, else NULL."""
    # The one-element array has the text parsed once for both uses.
    whole = lambda pair: F.when(_is_whole(pair), F.try_variant_get(pair, "$[0]", "variant"))
    return F.transform(F.array(_marked_pair(text)), whole)[0]


def with_members(frame, keep, text: Column, names):
    """``keep`` columns of ``frame`` plus what ``text`` holds, parsed once per row.

    Adds ``is_object`` (one standard JSON object) and for each of ``names``
    the member's value as a VARIANT and its kind (see ``value_of``, ``kind_of``).
    """
    parsed = evaluate_once(frame, keep, {"_pair": _marked_pair(text)})
    member = lambda name: F.when(F.col("is_object"), F.try_variant_get("_pair", f"$[0]['{name}']", "variant"))
    whole = evaluate_once(parsed, [*keep, "_pair"], {"is_object": _is_whole(F.col("_pair"))})
    values = evaluate_once(whole, [*keep, "is_object"], {f"_v_{name}": member(name) for name in names})
    known = [*keep, "is_object", *(f"_v_{name}" for name in names)]
    return evaluate_once(values, known, {f"_k_{name}": json_kind(value_of(name)) for name in names})


def value_of(name: str) -> Column:
    """The member's value in a frame from ``with_members``."""
    return F.col(f"_v_{name}")


def kind_of(name: str) -> Column:
    """The member's kind in a frame from ``with_members``."""
    return F.col(f"_k_{name}")


def evaluate_once(frame, keep, computed: dict):
    """``frame`` with ``keep`` columns plus ``computed`` columns, each evaluated once per row.

    The computed columns are produced by a one-row generator.  The optimizer
    pushes filters below plain projections by inlining the projected
    expressions, which would parse the same JSON text again for every
    reference; a filter cannot move below a generator's output, so downstream
    filters read the computed values instead of recomputing them.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in computed.items()])
    return frame.select(*keep, F.inline(F.array(packed)))


def json_kind(value: Column) -> Column:
    """One of missing, null, string, number, boolean or structured."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(MISSING))
        .when(F.is_variant_null(value), F.lit(NULL))
        .when(schema == "STRING", F.lit(STRING))
        .when(schema == "BOOLEAN", F.lit(BOOLEAN))
        .when(
            schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | schema.startswith("DECIMAL"),
            F.lit(NUMBER),
        )
        .otherwise(F.lit(STRUCTURED))
    )


def scalar_text(value: Column) -> Column:
    """Text of a scalar field: strings unquoted, numbers and booleans as Spark prints them."""
    return F.try_variant_get(value, "$", "string")


def written_number(text: Column, name: str) -> Column:
    """A number member as it is written in the object's text, such as ``7.0`` or ``1e2``.

    Parsed values print such numbers in another form, so every number of the
    text is put in quotes and the member is read from what is then a string.
    """
    quoted = F.regexp_replace(text, F.lit(NEXT_NUMBER_PATTERN), F.lit('$1"$2"'))
    return F.try_variant_get(F.try_parse_json(quoted), f"$['{name}']", "string")


def is_numeric_text(text: Column) -> Column:
    """True when a JSON string holds a number, NaN or Infinity."""
    return F.trim(text, F.lit(JSON_WHITESPACE)).rlike(NUMERIC_TEXT_PATTERN)


def numeric_value(kind: Column, value: Column) -> Column:
    """Double of a JSON number or numeric string; NULL for anything else.

    Numbers go through their exact decimal text, so the double is the correctly
    rounded value of what was written; ``1e999`` becomes infinity.
    """
    text = scalar_text(value)
    usable = (kind == NUMBER) | ((kind == STRING) & is_numeric_text(text))
    return F.when(usable, F.trim(text, F.lit(JSON_WHITESPACE)).try_cast("double"))


def is_finite(x: Column) -> Column:
    """True for a double that is neither NaN nor infinite."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
