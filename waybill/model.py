"""Schemas and keys for shipment messages at each stage from the broker to the event table.

A *record* is a message read from the broker, an *envelope* is that record as one JSON line in the
landing folder, and an *event* is its row in the event table. All three are keyed by topic,
partition and offset. The tracking id identifies a shipment, which has many events.
"""

RECORD_KEY = ("topic", "partition_id", "kafka_offset")
PARTITION_KEY = ("topic", "partition_id")

# Order a shipment's events by producer timestamp, breaking ties by record key.
EVENT_ORDER = ("kafka_timestamp", *RECORD_KEY)

BUSINESS_FIELDS = (
    "tracking_id",
    "event_message",
    "carrier",
    "item_list",
    "destination_code",
    "shipment_status",
)
# An event is usable only if it has a tracking id, a carrier and a status.
REQUIRED_FIELDS = ("tracking_id", "carrier", "shipment_status")

# Tracking id and destination formats, and the allowed carrier and status values.
TRACKING_ID_PATTERN = "TR[A-Z]{2,3}[0-9]+"
DESTINATION_PATTERN = "[A-Z]{2,3}"
CARRIERS = ("USPS", "DHL", "COR", "EXPRESS_POST")
STATUSES = ("Delivered", "En Route", "Shipped", "Returned_to_sender")

DELIVERED, EN_ROUTE, SHIPPED, RETURNED = STATUSES
IN_TRANSIT_STATUSES = (SHIPPED, EN_ROUTE)
TERMINAL_STATUSES = (DELIVERED, RETURNED)

RECORD_COLUMNS = {
    "topic": "string",
    "partition_id": "bigint",
    "kafka_offset": "bigint",
    "kafka_timestamp": "timestamp",
    "message_key": "binary",
    "message_value": "binary",
}

ENVELOPE_COLUMNS = {
    "topic": "string",
    "partition": "bigint",
    "offset": "bigint",
    "kafka_timestamp": "timestamp",
    "ingested_at": "timestamp",
    "message_key": "string",
    "message_value": "string",
    "message_size_bytes": "int",
}
ENVELOPE_TO_RECORD_KEY = {"partition": "partition_id", "offset": "kafka_offset"}

EVENT_COLUMNS = {
    "topic": "string",
    "partition_id": "bigint",
    "kafka_offset": "bigint",
    "kafka_timestamp": "timestamp",
    "ingested_at": "timestamp",
    **dict.fromkeys(BUSINESS_FIELDS, "string"),
    "raw_message": "string",
    "message_size_bytes": "int",
    "loaded_at": "timestamp",
}

# Event content, excluding the pipeline's processing timestamps.
CONTENT_COLUMNS = (
    "kafka_timestamp",
    *BUSINESS_FIELDS,
    "raw_message",
    "message_size_bytes",
)

# JSON payload of a probe, a health-check message that producers publish to verify delivery.
PROBE_COLUMNS = {
    "event_id": "bigint",
    "source": "string",
    "message": "string",
    "sent_at": "timestamp",
}

LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

COMMIT_COLUMNS = {
    "file_name": "string",
    "batch_id": "bigint",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}

CHECKPOINT_COLUMNS = {
    "batch_id": "bigint",
    "topic": "string",
    "partition_id": "bigint",
    "end_offset": "bigint",
    "batch_time": "timestamp",
    "is_committed": "boolean",
}

OUTBOUND_COLUMNS = {
    "event_id": "bigint",
    "source_name": "string",
    "message": "string",
    "sent_at": "timestamp",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
