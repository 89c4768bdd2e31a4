"""Typed access to decoded JSON values.

Messages are decoded once into VARIANT values (``from_json`` with a VARIANT
schema or a struct of VARIANT fields).  A VARIANT keeps the JSON type of each
value, so these helpers can tell a number from a numeric string, a missing key
(SQL NULL) from a JSON ``null``, and reject NaN and infinite numbers, all as
native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON decoding options: strict JSON, except that NaN and +-Infinity are read
# as numbers (they are then rejected as non-finite, not as malformed text).
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

# White space around a JSON document.
JSON_SPACE = " \t\n\r"

# Whole documents that decode to an empty or false value: null, false, a zero
# number, "", [] and {} (white space inside brackets allowed).
_EMPTY_DOCUMENT = (
    r'^(null|false|""|\[[ \t\n\r]*\]|\{[ \t\n\r]*\}'
    r"|-?0(\.0+)?([eE][+-]?[0-9]+)?)$"
)


def path(*keys: str) -> str:
    """A VARIANT path for nested object keys, e.g. ``$["a-b"]["c"]``."""
    return "$" + "".join(f'["{k}"]' for k in keys)


def field(variant: Column, *keys: str) -> Column:
    """The VARIANT under ``keys``; SQL NULL when a key is missing or a value
    on the way is not an object."""
    return F.try_variant_get(variant, path(*keys), "variant")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


def as_text(value: Column) -> Column:
    """The text of a JSON string; NULL for any other kind or a missing value."""
    return F.when(kind(value) == "STRING",
                  F.try_variant_get(value, "$", "string"))


def as_finite_number(value: Column) -> Column:
    """A JSON number as DOUBLE; NULL for other kinds, NaN and +-Infinity.

    Written back as JSON, a finite number is the only VARIANT that reads as
    a double: strings, and NaN and infinities, are quoted; true, false,
    null, objects and arrays are not numbers.  Reading the number's text
    rounds it exactly as a JSON decoder would.
    """
    return F.to_json(value).try_cast("double")


def is_text_or_null(value: Column) -> Column:
    """The VARIANT is a JSON string or a JSON null."""
    return kind(value).isin("STRING", "VOID")


def trimmed(text: Column) -> Column:
    """Text without surrounding JSON white space."""
    return F.btrim(text, F.lit(JSON_SPACE))


def is_empty_document(text: Column) -> Column:
    """True when the whole text is a JSON document that decodes to an empty
    or false value (see ``_EMPTY_DOCUMENT``)."""
    return trimmed(text).rlike(_EMPTY_DOCUMENT)


def looks_like_object(text: Column) -> Column:
    """The trimmed text starts with ``{`` and ends with ``}``.

    Combined with a successful decode this means the document is one JSON
    object; it also rejects text that carries junk after a complete object.
    """
    t = trimmed(text)
    return t.startswith("{") & t.endswith("}")


def as_one_value(text: Column) -> Column:
    """The text inside ``[`` ``]``: decoding it as an array makes anything
    after the first JSON value (a second value, a stray ``}``) either a
    syntax error or a second element, so a document is exactly one JSON
    value when the array has one element."""
    return F.concat(F.lit("["), text, F.lit("]"))


# A closing bracket followed by something other than a comma or the end of what
# is around it.  Only inside a string can a single JSON value have that.
_AFTER_BRACKET = r"\][ \t\n\r]*[^,\]} \t\n\r]"


def _closes_brackets(text: Column) -> Column:
    """The text ends the array that ``as_one_value`` puts around it, and opens
    another.  Such text is no JSON value inside braces either."""
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", JSON_OPTIONS)
    return text.rlike(_AFTER_BRACKET) & inside["v"].isNull()


def decode_single(text: Column, element_type: T.DataType) -> Column:
    """Decode ``text`` as exactly one JSON value of ``element_type``; NULL
    when it is not valid JSON or holds more than one value."""
    values = F.from_json(as_one_value(text), T.ArrayType(element_type), JSON_OPTIONS)
    return F.when((F.size(values) == 1) & ~_closes_brackets(text), F.element_at(values, 1))


def is_object_document(text: Column) -> Column:
    """The text is exactly one JSON object, checked without building any
    values."""
    checked = F.from_json(as_one_value(text), "array<struct<_x: string>>", JSON_OPTIONS)
    return (F.size(checked) == 1) & looks_like_object(text) & ~_closes_brackets(text)


def with_fields_once(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` (expressions over an already decoded column), each
    evaluated once per row.

    They are produced by a one-element ``inline``.  Catalyst pushes filters
    down through projections by copying the filtered expressions, which
    would re-run the decoding for every condition; it does not copy
    generator outputs, so filters on these fields stay cheap.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))
    return df.select("*", F.inline(packed))
