"""Top-level fields of JSON-valued variables.

A value counts as JSON only when the whole text is an object without repeated
keys.  The kind of each field (scalar or nested) comes from the parsed
variant; the text comes from a string map.

Spark's parsers stop after the first value and re-render numbers (``1.50``
becomes ``1.5``).  :func:`in_array` makes trailing text visible, and
:func:`quote_decimals` keeps numbers as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventwide.functions.columns import col

#: Standard JSON only: the parser would otherwise accept ``{'a': NaN}``.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Whatever precedes the next decimal or exponent number (marks, words, whole strings, integers), then that
#: number.  Possessive repeats neither backtrack nor recurse, however long the text is.
DECIMAL_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9]++(?![.eE0-9]))*+)'
                  r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])')


#: Text that no value holds.  It marks the end of an array that a value is put into.
END_MARK = "end of value 7c2e91d4"


def quote_decimals(text: Column) -> Column:
    """JSON text with its decimal and exponent numbers turned into strings, which parsers keep as written."""
    return F.regexp_replace(text, DECIMAL_NUMBER, '$1"$2"')


def in_array(text: Column, last: str) -> Column:
    """JSON text as the first item of an array that ends with ``last``.

    The text is one JSON value and nothing else if the array has exactly two
    items and ``last`` is the second.  Parsers stop where text ends the array
    itself, and then ``last`` is missing.
    """
    return F.concat(F.lit("["), text, F.lit(f",{last}]"))


def json_fields(value) -> Column:
    """``array<struct<key, scalar, text>>`` of an object's top-level fields.

    NULL when the text is not a JSON object (invalid JSON, duplicate keys,
    arrays and scalars).  ``scalar`` is true for strings, numbers, booleans
    and JSON null; ``text`` is the field as text, NULL for JSON null and for
    objects and arrays.
    """
    v = col(value).cast("string")
    items = F.try_variant_get(F.try_parse_json(in_array(v, f'"{END_MARK}"')), "$", "array<variant>")
    # A filter over one item tests and passes on the parsed text; a condition would parse it twice.
    whole = F.get(F.filter(F.array(items), lambda a: (F.size(a) == 2) & (F.try_variant_get(F.get(a, F.lit(1)), "$", "string") == END_MARK)), F.lit(0))
    as_variant = F.try_variant_get(whole[0], "$", "map<string,variant>")
    as_text = F.from_json(quote_decimals(v), "map<string,string>", STRICT)
    # Both maps are evaluated once and walked together; referring to them from
    # inside a per-key lambda would parse the text again for every key.
    fields = F.map_zip_with(as_variant, as_text, lambda k, kind, text: F.struct(
        k.alias("key"),
        _is_scalar(kind).alias("scalar"),
        F.when(_is_scalar(kind), text).alias("text"),
    ))
    # Only text that can open an object is parsed at all; most values are not JSON.
    return F.when(v.rlike(r"^\s*\{"), F.map_values(fields))


def _is_scalar(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
