"""Test the field extraction rules against hand-written cases. All payloads are synthetic."""

import random
import time

import pytest

from tests.awkward import random_malformed_payload, write_dataset
from tests.support import (
    assert_results_equal,
    physical_plan,
    record,
    create_records_df,
    collect_rows,
    run_sql,
)
from waybill.expected import load_expected_sql
from waybill.functions.extraction import parse_records
from waybill.functions.text import decode_utf8
from waybill.model import BUSINESS_FIELDS
from waybill.plans.payloads import parse_shipment_payloads
from waybill.sources import dataset

CASES = {
    "binary framing": (
        "\x00\x00\x00\x00\x01\x14TRKOV10269\x18Left the hub\x06DHL\x04\x10Red lamp\x08Desk"
        "\x00\x06BER\x12Delivered",
        ("TRKOV10269", "Left the hub", "DHL", "Red lamp Desk", "BER", "Delivered"),
    ),
    "dollar before the status": (
        "TRUS42\x10Bad addr\x08USPS\x02\x08Book\x00\x04NY$Returned_to_sender",
        ("TRUS42", "Bad addr", "USPS", "Book", "NY", "Returned_to_sender"),
    ),
    "printable framing and trailing spaces": (
        "TRDE7*Held at  customs$\x18EXPRESS_POST\x02BSteel bolt\x00\x06HAM\x10En Route  ",
        ("TRDE7", "Held at customs", "EXPRESS_POST", "Steel bolt", "HAM", "En Route"),
    ),
    "carrier before the id": (
        "DHL|TRAB1|Box|LON|Shipped",
        ("TRAB1", None, "DHL", "TRAB1 Box", "LON", "Shipped"),
    ),
    "carrier taken for a destination": (
        "TRAB1|ok|USPS|Shipped",
        ("TRAB1", "ok", "USPS", None, "SPS", "Shipped"),
    ),
    "line break hides the status": (
        "TRAB1|ok|DHL|Box|LON|Shipped\n",
        ("TRAB1", "ok", "DHL", None, None, None),
    ),
    "carrier inside a word": (
        "TRAB1|ok|DHLBox|LON|Shipped",
        ("TRAB1", None, None, None, "LON", "Shipped"),
    ),
    "code and status before the carrier": (
        "TRAB1|NYC Shipped late|DHL|Box|LON|Shipped",
        ("TRAB1", "NYC Shipped late", "DHL", None, "LON", "Shipped"),
    ),
    "code and status among the items": (
        "TRAB1|ok|COR|Box XL Shipped flat|LON|Shipped",
        ("TRAB1", "ok", "COR", "Box", "LON", "Shipped"),
    ),
    "code and another status": (
        "TRAB1|NYC Delivered|DHL|Box|LON|Shipped",
        ("TRAB1", "NYC Delivered", "DHL", "Box", "LON", "Shipped"),
    ),
    "lower-case destination": (
        "TRAB1|ok|DHL|Box|lon|Delivered",
        ("TRAB1", "ok", "DHL", "Box lon", None, "Delivered"),
    ),
    "four-letter destination": (
        "TRAB1|ok|DHL|Box|EGLL|Delivered",
        ("TRAB1", "ok", "DHL", "Box E", "GLL", "Delivered"),
    ),
    "item that looks like framing": (
        "TRAB1|ok|DHL|TVs|LON|Delivered",
        ("TRAB1", "ok", "DHL", "Vs", "LON", "Delivered"),
    ),
    "status inside a word": (
        "TRAB1|ok|DHL|Box|LON|NotDelivered",
        ("TRAB1", "ok", "DHL", "Box LON Not", None, "Delivered"),
    ),
    "non-ASCII text": (
        "TRAB1|café 😀 ok|DHL|Box|LON|Shipped",
        ("TRAB1", "caf ok", "DHL", "Box", "LON", "Shipped"),
    ),
    "id with too many letters": (
        "TRABCD1|ok|DHL|Box|LON|Shipped",
        (None, None, "DHL", "Box", "LON", "Shipped"),
    ),
    "message of framing only": (
        "TRAB1| * |DHL|Box|LON|Shipped",
        ("TRAB1", None, "DHL", "Box", "LON", "Shipped"),
    ),
    "id inside a word and two carriers": (
        "xTRAB12y|ok|COR|DHL|Box|LON|Shipped",
        ("TRAB12", "y ok", "COR", "DHL Box", "LON", "Shipped"),
    ),
    "status alone": ("Shipped", (None, None, None, None, None, "Shipped")),
    "short destination alone": ("NYShipped", (None, None, None, None, "NY", "Shipped")),
    "probe": (
        '{"event_id": 0, "source": "bench", "message": "line check"}',
        (None,) * 6,
    ),
    "empty": ("", (None,) * 6),
    "null": (None, (None,) * 6),
}


@pytest.fixture(scope="module")
def extracted(spark):
    records_df = create_records_df(
        spark, [record(n, text) for n, (text, _) in enumerate(CASES.values())]
    )
    rows = collect_rows(parse_records(records_df), "kafka_offset", *BUSINESS_FIELDS)
    return {name: row[1:] for name, row in zip(CASES, rows)}


@pytest.mark.parametrize("name", CASES)
def test_extracts_expected_fields(extracted, name):
    assert extracted[name] == CASES[name][1]


def test_malformed_payloads_match_reference_sql(spark, tmp_path):
    rng = random.Random(2)
    write_dataset(
        tmp_path,
        {
            "broker_records": [
                record(n, random_malformed_payload(rng)) for n in range(20_000)
            ]
        },
    )
    expected = run_sql(tmp_path, load_expected_sql("plans", "parse_shipment_payloads"))
    assert_results_equal(parse_shipment_payloads(spark, str(tmp_path)), expected)


def test_invalid_utf8_replacement_follows_unicode_recommendation(spark):
    rng = random.Random(3)
    boundary_bytes = bytes.fromhex("0041808f909fa0bfc0c2e0e4edeff0f4f5ff")
    values = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(0, 6))) for _ in range(3_000)
    ]
    records_df = create_records_df(
        spark, [record(n, value) for n, value in enumerate(values)]
    )
    decoded = collect_rows(
        records_df.select("kafka_offset", decode_utf8("message_value").alias("text"))
    )
    assert [text for _, text in decoded] == [
        value.decode(errors="replace") for value in values
    ]


def test_large_payloads_parse_fully_without_catastrophic_backtracking(spark):
    filler = ("AB" + "\x00 " * 100_000 + "Shipped" + " " * 100_000 + "x") * 3
    records_df = create_records_df(
        spark, [record(0, f"{filler}|TRAB1|ok|DHL|Box|LON|Delivered")]
    )
    start_time = time.monotonic()
    assert collect_rows(parse_records(records_df), *BUSINESS_FIELDS) == [
        ("TRAB1", "ok", "DHL", "Box", "LON", "Delivered")
    ]
    assert time.monotonic() - start_time < 30


def test_filtered_extraction_runs_once_without_shuffle_or_python_udf(spark, sample_dir):
    parsed_df = parse_records(dataset.records(spark, sample_dir))
    plan = physical_plan(parsed_df.filter("item_list IS NOT NULL AND carrier = 'DHL'"))
    assert plan.count("[^\\x20-\\x7E]") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan
