"""Typed field access on JSON text, through Spark's VARIANT type.

A line is a record when it parses as one JSON object.  Fields are read by
name and type-checked, so a string "4" is not taken for a number unless
asked for, and a number is never taken for a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import parse_number

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def with_parsed_object(lines: DataFrame, text: str, output: str) -> DataFrame:
    """Add the VARIANT of a text that is one JSON object; null for broken
    JSON, non-objects (arrays, scalars, ``null``), empty lines, and an object
    that anything but white space follows.

    The parser stops after the first value it can read.  The text is
    therefore parsed as the first element of an array whose second and last
    element is a hash of the text: what follows an object would break the
    array or move the hash.

    Both steps are generated columns of one value.  Spark would copy plain
    expressions into every filter and column that uses them, and parse as often."""
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = lines.select("*", F.explode(F.array(pair)).alias("_pair"))
    alone = (F.try_variant_get("_pair", "$[1]", "bigint") == mark) & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    starts = F.regexp_extract(text, r"^\s*(.)", 1) == "{"
    found = F.when(starts & alone, F.try_variant_get("_pair", "$[0]", "variant"))
    return parsed.select("*", F.explode(F.array(found)).alias(output)).drop("_pair")


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(_field(v, path))


def json_string(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_integer(v: Column, path: str, as_type: str = "bigint") -> Column:
    """The field when it is a JSON integer (in range of ``as_type``), else null."""
    return F.when(_kind(v, path).isin(_INTEGER_TYPES), F.try_variant_get(v, path, as_type))


def json_number_or_numeric_string(v: Column, path: str) -> Column:
    """A finite double from a JSON number, or from a string holding a
    finite number ("4"); null for anything else (booleans included)."""
    kind = _kind(v, path)
    is_number = kind.isin(_INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return (F.when(is_number, F.try_variant_get(v, path, "double"))
            .when(kind == "STRING", parse_number(F.try_variant_get(v, path, "string"))))
