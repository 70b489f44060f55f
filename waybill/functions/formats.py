"""Decode each payload according to its detected format, rather than by keyword matching.

The extraction rules of the event table lose non-ASCII text, item boundaries and any unrecognised
carrier or status. Decoding preserves all of these, and also handles the probe and device messages
published to the same topics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_count,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from waybill.functions.columns import first_matching_label, with_columns_evaluated_once
from waybill.functions.framing import (
    FRAMED_FIELDS,
    extract_frame_field,
    parse_frame_layout,
)
from waybill.functions.json_objects import with_json_fields
from waybill.functions.text import decode_utf8, is_full_match
from waybill.model import CARRIERS, PROBE_COLUMNS, STATUSES

DEVICE_COLUMNS = {
    "unit": "bigint",
    "site": "string",
    "state": "string",
    "battery": "int",
    "jobs": "bigint",
    "weight_kg": "double",
}

# Depot device message formats: the regex and the device column for each capture group.
DEVICE_FORMATS = {
    "heartbeat": (
        r"heartbeat unit=(\d+) battery=(\d+) queue=(\d+)",
        ("unit", "battery", "jobs"),
    ),
    "door": (
        r'<door site="([^"]*)" no="(\d+)" state="([^"]*)"/>',
        ("site", "unit", "state"),
    ),
    "weighbridge": (
        r"(\d+),([^,]*),([\d.]+),kg,weighbridge",
        ("unit", "site", "weight_kg"),
    ),
    "printer": (
        r"WARN printer (\d+) (\D+) after (\d+) jobs",
        ("unit", "state", "jobs"),
    ),
}

# Delimited shipment event formats: the separator and the fields that come before the items.
# Destination and status always come last.
DELIMITED_FORMATS = {
    "pipe_delimited": (r"\|", ("tracking_id", "event_message", "carrier")),
    "tab_delimited": (r"\t", ("carrier", "tracking_id")),
}

SHIPMENT_FORMATS = ("framed", *DELIMITED_FORMATS)

_PADDING = " \r\n"

# Delimited text has no length prefixes, so corruption can only be detected from field values:
# the destination code must not be mixed case, the status must not be a truncated known status,
# and the carrier must not be concatenated with an item.
_DESTINATION_CODE_PATTERN = "[A-Z0-9]{2,5}|[a-z]{2,3}"
_TRUNCATED_STATUSES = sorted(
    {status[:length] for status in STATUSES for length in range(len(status))}
)
_MERGED_FIELDS_PATTERN = (
    rf"^(?i:{'|'.join(CARRIERS)})\p{{Lu}}\p{{Ll}}|\p{{Lu}}{{3}}\p{{Ll}}"
)


def with_decoded_payload(
    records_df: DataFrame, payload_column: str = "message_value"
) -> DataFrame:
    """Add a binary payload's detected ``format``, a ``complete`` flag and its typed fields.

    Shipment formats populate the six fields from ``tracking_id`` to ``shipment_status``, with
    ``items`` as an array. Probe and device messages populate the ``probe`` and ``device`` structs.
    Trailing spaces and line breaks are ignored. An incomplete message retains any fields that
    could be parsed.
    """
    payload_format = col("format")
    text = col("_text")
    df = with_columns_evaluated_once(
        records_df, {"_text": rtrim(decode_utf8(payload_column), lit(_PADDING))}
    )
    df = with_columns_evaluated_once(df, {"format": _detect_format(text)})
    df = with_columns_evaluated_once(df, {"_parts": _parts(text)})
    df = with_json_fields(df, when(payload_format == "probe", text), PROBE_COLUMNS)
    df = with_columns_evaluated_once(
        df,
        {
            "frame": parse_frame_layout(
                when(payload_format == "framed", col(payload_column))
            )
        },
    )
    fields = (
        coalesce(
            extract_frame_field(col(payload_column), col("frame"), name),
            _parse_delimited_field(name),
        ).alias(name)
        for name in FRAMED_FIELDS
    )
    df = df.select("*", *fields)
    is_delimited_complete = (
        col("shipment_status").isNotNull()
        & (size("items") > 0)
        & ~col("carrier").rlike(_MERGED_FIELDS_PATTERN)
    )

    is_complete = (
        when(payload_format == "framed", col("frame.complete"))
        .when(payload_format.isin(*DELIMITED_FORMATS), is_delimited_complete)
        .when(payload_format == "probe", col("well_formed"))
        .otherwise(~payload_format.isin("empty", "unknown"))
    )
    return df.select(
        *records_df.columns,
        "format",
        is_complete.alias("complete"),
        "frame.schema_id",
        *FRAMED_FIELDS,
        when(col("well_formed"), struct(*PROBE_COLUMNS)).alias("probe"),
        _parse_device_reading(text).alias("device"),
    )


def _detect_format(text: Column) -> Column:
    return first_matching_label(
        {
            "empty": text == "",
            "framed": text.startswith("\x00"),
            "probe": text.startswith("{"),
            **{
                name: is_full_match(text, pattern)
                for name, (pattern, _) in DEVICE_FORMATS.items()
            },
            **{
                name: regexp_count(text, lit(separator)) > len(leading_fields)
                for name, (separator, leading_fields) in DELIMITED_FORMATS.items()
            },
        },
        otherwise="unknown",
    )


def _select_by_format(exprs_by_format: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("format") == name, expr) for name, expr in exprs_by_format.items())
    )


def _parts(text: Column) -> Column:
    return _select_by_format(
        {name: split(text, sep) for name, (sep, _) in DELIMITED_FORMATS.items()}
    )


def _parse_delimited_field(field: str) -> Column:
    """Extract a field from delimited text.

    Items are null unless the second-to-last part is a valid destination code, since the end of
    the item list is otherwise unknown.
    """
    parts = col("_parts")
    destination_code, status = (try_element_at(parts, lit(index)) for index in (-2, -1))
    has_destination = is_full_match(destination_code, _DESTINATION_CODE_PATTERN)
    if field == "destination_code":
        return when(has_destination, destination_code)
    if field == "shipment_status":
        return when(has_destination & ~status.isin(_TRUNCATED_STATUSES), status)
    exprs_by_format = {}
    for name, (_, leading_fields) in DELIMITED_FORMATS.items():
        if field == "items":
            item_count = size(parts) - len(leading_fields) - 2
            exprs_by_format[name] = when(
                has_destination, F.slice(parts, len(leading_fields) + 1, item_count)
            )
        elif field in leading_fields:
            exprs_by_format[name] = get(parts, leading_fields.index(field))
    return _select_by_format(exprs_by_format)


def _parse_device_reading(text: Column) -> Column:
    def build_device_struct(pattern: str, group_names: tuple[str, ...]) -> Column:
        captures = {
            name: regexp_extract(text, pattern, index)
            for index, name in enumerate(group_names, 1)
        }
        return struct(
            *(
                captures.get(name, lit(None)).try_cast(data_type).alias(name)
                for name, data_type in DEVICE_COLUMNS.items()
            )
        )

    return _select_by_format(
        {name: build_device_struct(*spec) for name, spec in DEVICE_FORMATS.items()}
    )
