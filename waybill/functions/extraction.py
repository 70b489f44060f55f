"""Extract the six business fields from a payload that has no declared schema.

Three anchors are located independently in the printable form of the payload: the first
tracking id, the first whole-word carrier match, and the trailing status. The other fields
are extracted from the text between them::

    |||||TRKOV10269|Left the hub|DHL||Red lamp|Desk||BER|Delivered
         tracking   message      carrier items       dest status

A field is null if its anchors are missing or out of order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    greatest,
    instr,
    length,
    lit,
    octet_length,
    regexp_instr,
    regexp_substr,
    rtrim,
    split,
    substring,
    transform,
    when,
)

from waybill.functions.columns import (
    ColumnOrName,
    first_matching_label,
    with_columns_evaluated_once,
)
from waybill.functions.text import decode_utf8, printable, clean_text, tidy_items
from waybill.model import (
    BUSINESS_FIELDS,
    CARRIERS,
    DESTINATION_PATTERN,
    STATUSES,
    TRACKING_ID_PATTERN,
)

CARRIER_PATTERN = rf"\b(?:{'|'.join(CARRIERS)})\b"
# Characters allowed between the destination and the status.
DESTINATION_PADDING = "$| "


def with_business_fields(
    df: DataFrame, payload: ColumnOrName, fields: Sequence[str] = BUSINESS_FIELDS
) -> DataFrame:
    """Add the requested fields of a text payload to a batch or streaming DataFrame.

    Besides the business fields, ``fields`` may include ``items``: the item list as an array, split
    on non-printable characters in the payload. Anchors that no requested field depends on are
    pruned from the plan.
    """
    text = col("_text")
    anchors_df = (
        df.withColumn("_text", rtrim(printable(payload)))
        .withColumns(
            {
                "_tracking_id": regexp_substr(text, lit(TRACKING_ID_PATTERN)),
                "_carrier_at": regexp_instr(text, lit(CARRIER_PATTERN)),
                "_status": first_matching_label(
                    {status: text.endswith(status) for status in STATUSES}
                ),
            }
        )
        .withColumns({"_carrier": _carrier(), "_destination": _destination()})
    )
    temp_columns = [name for name in anchors_df.columns if name not in df.columns]
    return with_columns_evaluated_once(
        anchors_df, {name: _FIELD_EXTRACTORS[name]() for name in fields}
    ).drop(*temp_columns)


def parse_records(
    records_df: DataFrame, fields: Sequence[str] = BUSINESS_FIELDS
) -> DataFrame:
    """Decode the binary payload of broker records and add the requested fields."""
    return with_business_fields(records_df, decode_utf8("message_value"), fields)


def _substring_between(start: Column, end: Column) -> Column:
    """Return the text in ``[start, end)``, or an empty string if ``end`` precedes ``start``."""
    return substring("_text", start, greatest(end - start, lit(0)))


def _status_position() -> Column:
    return octet_length("_text") - octet_length("_status") + 1


def _carrier() -> Column:
    position = col("_carrier_at")
    conditions = {
        carrier: substring("_text", position, len(carrier)) == carrier
        for carrier in CARRIERS
    }
    return when(position > 0, first_matching_label(conditions))


def _destination() -> Column:
    before_status = rtrim(
        _substring_between(lit(1), _status_position()), lit(DESTINATION_PADDING)
    )
    return regexp_substr(
        substring(before_status, -3, 3), lit(f"{DESTINATION_PATTERN}$")
    )


def _message_span() -> Column:
    tracking_id = col("_tracking_id")
    return _substring_between(
        instr("_text", tracking_id) + length(tracking_id), col("_carrier_at")
    )


def _item_span() -> Column:
    """Return the item text that follows the carrier.

    It ends at the first destination code followed by the row's status, or at the status if the
    row has no destination.
    """
    destination_position = coalesce(
        *(
            when(
                col("_status") == status,
                regexp_instr(
                    "_text",
                    lit(f"{DESTINATION_PATTERN}[{DESTINATION_PADDING}]*+{status}"),
                ),
            )
            for status in STATUSES
        )
    )
    end = when(col("_destination").isNull(), _status_position()).otherwise(
        destination_position
    )
    return _substring_between(col("_carrier_at") + length("_carrier"), end)


_FIELD_EXTRACTORS = {
    "tracking_id": lambda: col("_tracking_id"),
    "event_message": lambda: clean_text(_message_span()),
    "carrier": lambda: col("_carrier"),
    "item_list": lambda: tidy_items(_item_span()),
    "destination_code": lambda: col("_destination"),
    "shipment_status": lambda: col("_status"),
    "items": lambda: array_compact(transform(split(_item_span(), r"\|"), tidy_items)),
}
