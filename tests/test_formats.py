"""Test payload decoding by format. All messages, including malformed ones, are synthetic."""

import random

from tests.support import (
    timestamp_at,
    event,
    create_events_df,
    payload,
    record,
    create_records_df,
    collect_rows,
)
from waybill.functions.framing import FRAMED_FIELDS
from waybill.jobs.dead_letters import replay_dead_letters, recover_dead_letters
from waybill.model import BUSINESS_FIELDS, RECORD_KEY
from waybill.plans.payloads import (
    decode_payloads_by_schema,
    decode_record_payloads,
    extraction_error_rates,
    count_extraction_errors,
)
from waybill.sources import dataset
from waybill.sources.record_tables import import_events, record_table
from waybill.streaming.events import with_route

HEADER = b"\x00\x00\x00\x01\x02"
MESSAGE = ("TRAB1", "Remis à 📦", "QUICKBOAT", ["Crème jar", "Desk"], "lon", "Held")


def encode_varint(number):
    zigzag = (number << 1) ^ (number >> 63)
    encoded = b""
    while zigzag > 0x7F:
        encoded = encoded + bytes([zigzag & 0x7F | 0x80])
        zigzag = zigzag >> 7
    return encoded + bytes([zigzag])


def strings(*texts):
    return b"".join(encode_varint(len(text.encode())) + text.encode() for text in texts)


def framed(tracking_id, note, carrier, items, destination, status, sized_blocks=False):
    if sized_blocks:
        encoded_items = b"".join(
            encode_varint(-1) + encode_varint(len(strings(i))) + strings(i)
            for i in items
        )
    else:
        encoded_items = encode_varint(len(items)) + strings(*items) if items else b""
    encoded_items += encode_varint(0)
    return (
        HEADER
        + strings(tracking_id, note, carrier)
        + encoded_items
        + strings(destination, status)
    )


def payloads_to_records(spark, payloads):
    return create_records_df(
        spark, [record(n, value) for n, value in enumerate(payloads)]
    )


def decode(spark, payloads, *columns):
    rows = collect_rows(
        decode_record_payloads(payloads_to_records(spark, payloads)),
        "kafka_offset",
        *columns,
    )
    return [row[1:] for row in rows]


def test_framed_messages_round_trip(spark):
    rng = random.Random(4)

    def make_text():
        return "".join(rng.choices("aZ9 |\t\n\x00é📦", k=rng.choice([0, 3, 70, 9_000])))

    messages = [
        (
            make_text(),
            make_text(),
            make_text(),
            [make_text() for _ in range(rng.choice([0, 1, 70]))],
            make_text(),
            make_text(),
        )
        for _ in range(40)
    ]
    payloads = [
        framed(*message, sized_blocks=n % 2) for n, message in enumerate(messages)
    ]
    assert decode(
        spark, payloads, "format", "complete", "schema_id", *FRAMED_FIELDS
    ) == [("framed", True, 258, *message) for message in messages]


def test_truncated_message_decodes_only_leading_fields(spark):
    encoded = framed(*MESSAGE)
    decoded = decode(
        spark,
        [encoded[:end] for end in range(1, len(encoded))],
        "complete",
        *FRAMED_FIELDS,
    )
    field_counts = [
        sum(field is not None for field in fields) for _, *fields in decoded
    ]
    assert field_counts == sorted(field_counts) and set(field_counts) == set(range(6))
    assert decoded == [
        (False, *MESSAGE[:count], *[None] * (6 - count)) for count in field_counts
    ]


def test_invalid_lengths_and_trailing_non_padding_mark_message_incomplete(spark):
    encoded = framed(*MESSAGE)
    prefix = HEADER + strings("a", "b", "c")
    malformed = [
        HEADER + encode_varint(-1),
        HEADER + b"\xff" * 30,
        prefix + encode_varint(2**60),
        encoded + b"x",
    ]
    assert decode(spark, [encoded + b" \n", *malformed], "complete") == [
        (True,),
        *[(False,)] * 4,
    ]


def test_decodes_delimited_shipments(spark):
    payloads = [
        "TRAB1|ok|dhl|茶碗|Box|LON|Held\n",
        "TRAB1||DHL|LON|Held",
        "DHL\tTRAB1\tBox\tNY\tHeld",
    ]
    assert decode(spark, payloads, "format", *FRAMED_FIELDS) == [
        ("pipe_delimited", "TRAB1", "ok", "dhl", ["茶碗", "Box"], "LON", "Held"),
        ("pipe_delimited", "TRAB1", "", "DHL", [], "LON", "Held"),
        ("tab_delimited", "TRAB1", None, "DHL", ["Box"], "NY", "Held"),
    ]


def test_malformed_delimited_shipments_are_incomplete_and_not_scored(spark):
    cases = {
        "TRAB1|Left hub|DHL|Red lamp|LON|Shipped": (True, "LON", "Shipped"),
        "TRAB1|Left hub|DHL|Red lamp|Oak desk|Blue ch": (False, None, None),
        "TRAB1|Left hub|DHL|Red lamp|LON|Deliv": (False, "LON", None),
        "DHL\tTRAB1\tRed lamp\tLON\t": (False, "LON", None),
        "TRAB1|Left hub|EXPRESS_POSTCrate|ZUQ|En Route": (False, "ZUQ", "En Route"),
        "TRAB1|Left hub|dhlCrate|Oak desk|ZUQ|En Route": (False, "ZUQ", "En Route"),
        "TRAB1|Left hub|DHL|ZUQ|En Route": (False, "ZUQ", "En Route"),
    }
    actual = decode(spark, cases, "complete", "destination_code", "shipment_status")
    assert actual == list(cases.values())
    assert set(
        collect_rows(
            count_extraction_errors(payloads_to_records(spark, cases)), "records"
        )
    ) == {(1,)}


def test_replay_loads_decodable_dead_letters_with_original_values(spark, tmp_path):
    cases = {
        framed(*MESSAGE): "recovered",
        framed("TRAB2", "", "dhl", [], "NY", "Shipped"): "recovered",
        framed("trab3", *MESSAGE[1:]): "unidentified",
        framed(*MESSAGE)[:-1]: "damaged",
        b'{"event_id": 4}': "foreign",
        b"": "foreign",
    }
    routed_df = with_route(payloads_to_records(spark, [*cases, payload(), None]))
    existing_df = create_events_df(spark, [event(n, carrier="old") for n in (1, 2)])
    target = import_events(existing_df, f"{tmp_path}/events")
    for _ in range(2):
        outcomes_df = replay_dead_letters(
            routed_df.union(routed_df), target, f"{tmp_path}/remaining"
        )
    assert collect_rows(outcomes_df, "kafka_offset", "outcome") == list(
        enumerate(cases.values())
    )
    assert collect_rows(target.read(), "kafka_offset", *BUSINESS_FIELDS) == [
        (0, "TRAB1", "Remis à 📦", "QUICKBOAT", "Crème jar Desk", "lon", "Held"),
        (1, "TRAB2", None, "dhl", None, "NY", "Shipped"),
        (2, None, None, "old", None, None, None),
    ]
    remaining_df = record_table(spark, f"{tmp_path}/remaining").read()
    assert collect_rows(remaining_df, "message_value", "outcome") == sorted(
        [*cases.items()][2:]
    )


def test_every_dead_letter_has_one_outcome(spark, sample_dir):
    dead_letters = recover_dead_letters(spark, sample_dir).toArrow()
    routed_df = with_route(dataset.records(spark, sample_dir).distinct())
    expected_df = routed_df.filter("route IN ('incomplete', 'unparsed')")
    assert collect_rows(dead_letters, *RECORD_KEY, "route") == collect_rows(
        expected_df, *RECORD_KEY, "route"
    )
    outcomes = {
        (outcome, tracking_id is not None)
        for outcome, tracking_id in collect_rows(dead_letters, "outcome", "tracking_id")
    }
    assert {outcome for outcome, has_id in outcomes if has_id} == {"recovered"}
    assert ("recovered", False) not in outcomes


def test_decodes_probes_and_device_messages(spark):
    cases = {
        "heartbeat unit=2 battery=49 queue=1": (
            "heartbeat",
            {"unit": 2, "battery": 49, "jobs": 1},
        ),
        '<door site="NY" no="0" state="open"/>\r\n': (
            "door",
            {"unit": 0, "site": "NY", "state": "open"},
        ),
        "8,NY,157.5,kg,weighbridge": (
            "weighbridge",
            {"unit": 8, "site": "NY", "weight_kg": 157.5},
        ),
        "WARN printer 3 stuck after 7 jobs": (
            "printer",
            {"unit": 3, "state": "stuck", "jobs": 7},
        ),
        '{"event_id": 4, "sent_at": "2025-04-01T00:00:00Z"}': (
            "probe",
            {"event_id": 4, "sent_at": timestamp_at(0)},
        ),
        '{"event_id": 4': ("probe", {}),
        "hello": ("unknown", {}),
        "": ("empty", {}),
    }
    rows = decode(spark, cases, "format", "complete", "probe", "device")
    for (actual_format, complete, probe, device), (
        expected_format,
        expected_fields,
    ) in zip(rows, cases.values()):
        fields = {k: v for k, v in (probe or device or {}).items() if v is not None}
        assert (actual_format, complete, fields) == (
            expected_format,
            bool(expected_fields),
            expected_fields,
        )


def test_nearly_all_sample_payloads_decode_completely(spark, sample_dir):
    complete_flags = collect_rows(
        decode_payloads_by_schema(spark, sample_dir), "complete"
    )
    assert complete_flags.count((True,)) > 0.98 * len(complete_flags)


def test_extraction_errors_distinguish_missed_from_distorted(spark):
    valid_payload = framed("TRAB1", "", "DHL", ["Box", "Desk"], "LON", "Shipped")
    errors_df = count_extraction_errors(
        payloads_to_records(
            spark, [valid_payload, framed(*MESSAGE), valid_payload[:-1], "hello"]
        )
    )
    assert collect_rows(
        errors_df, "field", "records", "exact", "missed", "distorted", "error_rate"
    ) == [
        ("carrier", 2, 1, 1, 0, 0.5),
        ("destination_code", 2, 1, 1, 0, 0.5),
        ("event_message", 2, 1, 1, 0, 0.5),
        ("item_list", 2, 1, 1, 0, 0.5),
        ("shipment_status", 2, 1, 1, 0, 0.5),
        ("tracking_id", 2, 2, 0, 0, 0.0),
    ]
    # A 24-byte note has the length prefix "0", which extraction misreads as part of the tracking ID.
    id_errors_df = count_extraction_errors(
        payloads_to_records(spark, [framed("TRAB1", "x" * 24, *MESSAGE[2:])])
    )
    assert collect_rows(id_errors_df.filter("distorted > 0"), "field") == [
        ("tracking_id",)
    ]


def test_error_rates_account_for_every_message(spark, data_dir):
    count_cols = ("records", "exact", "missed", "distorted")
    rows = collect_rows(extraction_error_rates(spark, data_dir), *count_cols)
    assert rows and all(total == sum(outcome_counts) for total, *outcome_counts in rows)
