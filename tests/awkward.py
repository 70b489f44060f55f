"""Generate a small dataset dominated by edge cases.

All data, including the corrupted payloads and lines, is synthetic. It covers key skew (one tracking
id has a third of the rows), tied and pre-1970 timestamps, repeated redelivery of one record, and
frequent nulls in every nullable column.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import TABLE_SCHEMAS, arrow_table, timestamp_at, envelope
from waybill.model import CARRIERS, STATUSES

TEST_TOPICS = ["scans", "kiosk_scans", "Scans", "dépôt/2", "007"]
DESTINATION_CODES = ["LON", "NY", "BER", "HAM", "OSL"]
# An outage on day 9 is followed by a burst.
INGEST_DAYS = [*range(9), *[10] * 6, 11]
ITEMS = [
    "Red lamp",
    "Desk",
    "BSteel bolt",
    "TVs",
    "Crème jar",
    " * ",
    "Box  XL",
    "Desk",
]
PAYLOAD_FRAGMENTS = [
    *CARRIERS,
    *STATUSES,
    *DESTINATION_CODES,
    *ITEMS,
    *("TRAB1", "TRKOV10269", "TRABCD1", "EGLL", "7", "_", "x", "😀", "é"),
    *("|", "|", "\x00", "\x06", "\n", " ", "  ", "$", "*", "\x7f", " "),
]


def random_malformed_payload(rng):
    """Return a payload of field values and delimiters in random order."""
    parts = rng.choices(PAYLOAD_FRAGMENTS, k=rng.randint(0, 9))
    parts.append(rng.choice([*STATUSES, ""]))
    return "".join(rng.choice(["", "|", "\x02"]) + part for part in parts) + rng.choice(
        ["", " "]
    )


def write_dataset(output_dir, tables):
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), columns), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    lines = _lines(rng)
    return {
        "shipment_events": [
            _random_event(rng, key) for key in _random_unique_keys(rng, 600)
        ],
        "broker_records": _random_records(rng),
        "landing_lines": lines,
        "landing_commits": _commits(rng, lines),
        "checkpoint_offsets": _random_checkpoint_offsets(rng),
        "outbound_events": _random_outbound_events(rng),
    }


def _maybe_null(rng, value, null_rate=0.12):
    return None if rng.random() < null_rate else value


def _random_key(rng):
    partition = rng.choice([0, 0, 0, 1, 2])
    first_offset = 2**33 - 40 if partition == 1 else 0
    return rng.choice(TEST_TOPICS), partition, first_offset + rng.randrange(90)


def _random_unique_keys(rng, count):
    return list(dict.fromkeys(_random_key(rng) for _ in range(count)))


def _random_timestamp(rng):
    if rng.random() < 0.02:
        return datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=UTC)
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 61_000_999]))
    return timestamp_at(24 * rng.randrange(22)) + jitter


def _tracking_id(rng):
    return "TRZZ00000" if rng.random() < 1 / 3 else f"TRAB{rng.randrange(45) * 100_000}"


def _random_payload(rng):
    draw = rng.random()
    if draw < 0.15:
        return random_malformed_payload(rng)
    if draw < 0.22:
        probe = {
            "event_id": rng.choice([3, 2**40, "3", 3.5, None]),
            "source": rng.choice(["bench", 5]),
            "sent_at": rng.choice(
                ["2025-04-01T02:00:00.000001+02:00", "2025-04-01T02:00:00", 5]
            ),
        }
        return rng.choice(
            [json.dumps(probe), json.dumps(probe)[:-3], json.dumps(probe) + "x"]
        )
    items = "\x08".join(rng.sample(ITEMS, rng.randint(0, 5)))
    carrier = rng.choice([*CARRIERS, "dhl"])
    status = rng.choice([*STATUSES * 3, "Held"])
    suffix = rng.choice(["", "", "", "", "", " ", "\n"])
    return (
        f"\x00\x01{_tracking_id(rng)}{rng.choice('*$$$2')}on  belt\x06{carrier}\x04{items}"
        f"\x00{rng.choice(DESTINATION_CODES)}\x0e{status}{suffix}"
    )


def _random_records(rng):
    rows = []
    for key in _random_unique_keys(rng, 500):
        bad_utf8 = rng.choice([b""] * 12 + [b"\xf0\x9f", b"\xed\xa0\x80", b"\x80\xff"])
        message_key = rng.choice(
            [_tracking_id(rng).encode(), b"TRAB0\n", b"event-3", b"", None]
        )
        value = _maybe_null(
            rng,
            rng.choice([b""] + [bad_utf8 + _random_payload(rng).encode()] * 20),
            0.05,
        )
        is_retry = rows and rows[-1][0] == key[0] and rng.random() < 0.3
        rows.append(
            (
                *key,
                *(
                    rows[-1][3:]
                    if is_retry
                    else (_random_timestamp(rng), message_key, value)
                ),
            )
        )
    return rows + rng.choices(rows, k=30) + [rows[0]] * 150


def _random_event(rng, key):
    note = rng.choice(
        ["ok", "", f"Replaces {_tracking_id(rng)} and TRXY{rng.randrange(9)}"]
    )
    fields = (
        rng.choice([_tracking_id(rng)] * 15 + ["", "trab1", "TRAB1\n"]),
        note if rng.random() < 0.2 else "Sorted",
        rng.choice([*CARRIERS[:2] * 3, " DHL", ""]),
        rng.choice(ITEMS),
        rng.choice([*DESTINATION_CODES * 2, "lon", "NY\n"]),
        rng.choice([*STATUSES * 3, "LOST", ""]),
    )
    null_rate = rng.choice([0.1] * 12 + [1])
    return (
        *key,
        _maybe_null(rng, _random_timestamp(rng), 0.05),
        _maybe_null(
            rng, timestamp_at(24 * rng.choice(INGEST_DAYS) + rng.choice([0, 0, 0, 1]))
        ),
        *(_maybe_null(rng, value, null_rate) for value in fields),
        rng.choice(["", "again", _random_payload(rng).replace("\x00", "")]),
        _maybe_null(rng, rng.choice([-1, 0, 1, 63, 64, 2**31 - 1])),
        timestamp_at(600),
    )


def _random_landing_line(rng):
    topic, partition, offset = (
        _random_key(rng) if rng.random() < 0.8 else ("scans", 0, 7)
    )
    fields = {
        "topic": topic,
        "partition": partition,
        "ingested_at": rng.choice(
            ["2025-04-02T01:00:00.000+02:00", "2025-04-02T00:00:00.001Z"]
        ),
        "message_key": rng.choice(["k", None, 5]),
    }
    if rng.random() < 0.1:
        name = rng.choice(
            [*fields, "kafka_timestamp", "message_value", "message_size_bytes"]
        )
        fields[name] = rng.choice(
            [None, "2025-04-01T00:00:00", 1.5, 2**40, True, [], {"a": 1}]
        )
    value = rng.choice(
        ["a\x00c", "ab", "a\x00b", "", _random_payload(rng), _random_payload(rng)]
    )
    text = envelope(offset, value, **fields)
    malformed_lines = [
        "",
        " \t",
        text[:40],
        text + text,
        f"[{text}]",
        "null",
        text.upper(),
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.06 else text


def _lines(rng):
    file_names = [f"part-{rng.getrandbits(24):x}.json" for _ in range(70)]
    file_names += [
        "part-é.json",
        "part-1.json.tmp",
        "old/part-1.json",
        ".part-1.json.crc",
    ]
    return [
        (name, n + 1, _random_landing_line(rng))
        for name in file_names
        for n in range(rng.randint(1, 11))
    ]


def _commits(rng, lines):
    file_sizes = {"part-empty.json": 0, "part-gone.json": 99}
    for name, _, text in lines:
        file_sizes[name] = file_sizes.get(name, 0) + len(text.encode()) + 1
    commits = [
        (name, rng.randrange(-2, 50), size + rng.choice([0, 0, 0, 7]), timestamp_at(0))
        for name, size in file_sizes.items()
        if rng.random() < 0.9
    ]
    return [*commits, ("part-idle.json", 77, 0, timestamp_at(0))]


def _random_checkpoint_offsets(rng):
    committed_batches = {"scans": 2, "Scans": 1, "007": 0, "retired": 2, "unread": 0}
    return [
        (
            batch,
            topic,
            partition,
            rng.randrange(60),
            timestamp_at(batch),
            batch < committed,
        )
        for batch in range(3)
        for topic, committed in committed_batches.items()
        for partition in (0, 1)
    ]


def _random_outbound_events(rng):
    texts = [
        "",
        ' "quoted" \\ ',
        "\x00\x01\n ",
        "接続 ✅",
        "see TRAB12 Delivered",
        "x" * 40_000,
    ]
    rows = [
        (
            rng.choice([0, 1, -5, 2**40]),
            _maybe_null(rng, "bench"),
            _maybe_null(rng, rng.choice(texts)),
            _maybe_null(rng, _random_timestamp(rng)),
        )
        for _ in range(40)
    ]
    return rows + rows[:5]
