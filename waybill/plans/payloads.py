"""Parse, decode and inspect the raw payload of each broker record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    is_valid_utf8,
    length,
    lit,
    nullif,
    octet_length,
    struct,
    when,
)

from waybill.functions.columns import first_matching_label
from waybill.functions.extraction import parse_records
from waybill.functions.formats import with_decoded_payload
from waybill.functions.text import (
    decode_utf8,
    is_full_match,
    printable,
    remove_nul_chars,
)
from waybill.model import BUSINESS_FIELDS, RECORD_KEY, TRACKING_ID_PATTERN
from waybill.sources import dataset


def deduplicate_payloads(records: DataFrame) -> DataFrame:
    """Return distinct record keys and non-null payloads, dropping redeliveries before parsing."""
    with_payload = records.filter(col("message_value").isNotNull())
    return with_payload.select(*RECORD_KEY, "message_value").distinct()


def extract_business_fields(records: DataFrame) -> DataFrame:
    """Extract the six business fields from every record that has a payload."""
    return parse_records(deduplicate_payloads(records)).drop("message_value")


def decode_record_payloads(records: DataFrame) -> DataFrame:
    """Return the format and typed fields of every record that has a payload."""
    return with_decoded_payload(deduplicate_payloads(records)).drop("message_value")


def build_text_views(records: DataFrame) -> DataFrame:
    """Return each payload's parser input text, stored text and size metrics."""
    return (
        deduplicate_payloads(records)
        .withColumn("text", decode_utf8("message_value"))
        .withColumn("raw_message", remove_nul_chars("text"))
        .select(
            *RECORD_KEY,
            printable("text").alias("printable"),
            "raw_message",
            length("text").alias("size_chars"),
            octet_length("message_value").alias("size_bytes"),
            (octet_length("text") - octet_length("raw_message")).alias("nul_count"),
            is_valid_utf8(col("message_value").cast("string")).alias("valid_utf8"),
        )
    )


def measure_key_agreement(records: DataFrame) -> DataFrame:
    """Compare tracking ids from the message key and the payload, and count outcomes per topic.

    ``extra_digits`` is the typical extraction error: a length prefix after the id decodes as a
    digit and is matched as part of the id.
    """
    key = decode_utf8("message_key")
    key_id = col("key_id")
    extracted_id = col("tracking_id")
    match_type = first_matching_label(
        {
            "neither": key_id.isNull() & extracted_id.isNull(),
            "key_only": extracted_id.isNull(),
            "payload_only": key_id.isNull(),
            "equal": extracted_id == key_id,
            "extra_digits": extracted_id.startswith(key_id),
        },
        otherwise="different",
    )
    return (
        parse_records(records.filter(col("message_value").isNotNull()), ["tracking_id"])
        .withColumn("key_id", when(is_full_match(key, TRACKING_ID_PATTERN), key))
        .select(*RECORD_KEY, "key_id", match_type.alias("verdict"))
        .distinct()
        .groupBy("topic", "verdict")
        .agg(count("*").alias("records"), count_distinct("key_id").alias("key_ids"))
    )


def count_extraction_errors(records: DataFrame) -> DataFrame:
    """Compare extracted values with decoded values and count outcomes per format and field.

    Only complete shipment messages are evaluated. A value is ``missed`` if extraction returns null
    for a populated field, and ``distorted`` if it returns a different value.
    """
    messages = with_decoded_payload(deduplicate_payloads(records)).filter(
        col("complete") & col("items").isNotNull()
    )
    expected = struct(
        *(nullif(col(name), lit("")).alias(name) for name in BUSINESS_FIELDS)
    )
    decoded = messages.withColumn("item_list", array_join("items", " ")).select(
        "format", "message_value", expected.alias("sent")
    )
    outcomes = {
        name: first_matching_label(
            {
                "exact": col(name).eqNullSafe(col("sent")[name]),
                "missed": col(name).isNull(),
            },
            otherwise="distorted",
        )
        for name in BUSINESS_FIELDS
    }
    return (
        parse_records(decoded)
        .withColumns(outcomes)
        .unpivot("format", list(BUSINESS_FIELDS), "field", "outcome")
        .groupBy("format", "field")
        .agg(
            count("*").alias("records"),
            *(
                count_if(col("outcome") == o).alias(o)
                for o in ("exact", "missed", "distorted")
            ),
        )
        .withColumn("error_rate", 1 - col("exact") / col("records"))
    )


def parse_shipment_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction rules on the broker records and return the six business fields."""
    return extract_business_fields(dataset.records(spark, data_dir))


def decode_payloads_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload by its format, keeping non-ASCII text and values outside the rules."""
    return decode_record_payloads(dataset.records(spark, data_dir))


def extraction_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-field error rate of the extraction rules on well-formed messages."""
    return count_extraction_errors(dataset.records(spark, data_dir))


def payload_text_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each payload's parser input next to its stored text, for debugging extraction rules."""
    return build_text_views(dataset.records(spark, data_dir))


def key_tracking_id_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the extracted tracking ids against the message keys."""
    return measure_key_agreement(dataset.records(spark, data_dir))
