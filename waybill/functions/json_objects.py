"""Strict parsing of JSON objects against a declared schema.

Spark's JSON reader is permissive: it coerces numbers to strings and timestamps, interprets local
times in the session time zone, and ignores anything after the first value. This module avoids
those behaviors so that a load can report why it rejects a line.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    overlay,
    replace,
    schema_of_variant,
    substring,
    when,
    xxhash64,
)

from waybill.functions.columns import with_columns_evaluated_once
from waybill.functions.text import is_full_match
from waybill.model import to_ddl

ISO_INSTANT = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"


def with_json_fields(
    df: DataFrame, text: Column, columns: Mapping[str, str]
) -> DataFrame:
    """Parse a JSON string, adding ``well_formed`` and one typed column per declared field.

    The text is well formed if it is exactly one JSON object. A field is null if it is missing or
    has the wrong JSON type, or if the text is malformed. Timestamps must be ISO 8601 strings with
    an explicit time zone. Undeclared fields are ignored, and names are case-sensitive.
    """
    # Parse "[text, sentinel]" to detect trailing content: the sentinel is the second element only
    # if nothing follows the object. It is a hash of the text, so the input cannot spoof it.
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["),
        text,
        lit(f',{{"{_END_SENTINEL}":'),
        sentinel.cast("string"),
        lit("}]"),
    )
    # Only a JSON string can match the timestamp pattern, so timestamps need no variant type check.
    raw_types = {
        name: "string" if dtype == "timestamp" else "variant"
        for name, dtype in columns.items()
    }
    schema = f"array<struct<{to_ddl(raw_types | {_END_SENTINEL: 'bigint'})}>>"
    values = from_json(wrapped, schema, _STRICT_JSON_OPTIONS)

    document = get("_values", 0)
    parsed_sentinel = get("_values", 1)[_END_SENTINEL]
    parsed = with_columns_evaluated_once(
        df, {"_values": values, "_mark": sentinel}
    ).withColumn(
        "well_formed", document.isNotNull() & parsed_sentinel.eqNullSafe(col("_mark"))
    )
    fields = {
        name: when(col("well_formed"), _cast_variant(document[name], dtype))
        for name, dtype in columns.items()
    }
    return with_columns_evaluated_once(parsed, fields).drop("_values", "_mark")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset; return null for anything else."""
    has_seconds = substring(text, 17, 1) == ":"
    normalized = when(has_seconds, replace(text, lit(","), lit("."))).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    return when(is_full_match(text, ISO_INSTANT), normalized.try_cast("timestamp"))


def _cast_variant(value: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        return parse_iso_timestamp(value)
    json_type = "STRING" if dtype == "string" else "BIGINT"
    return when(schema_of_variant(value) == json_type, value.try_cast(dtype))
