"""Tests for shipment and volume reports against hand-computed results. Hour 0 is on a Tuesday."""

from datetime import date

from tests.support import (
    timestamp_at,
    collect_column,
    event,
    create_events_df,
    payload,
    record,
    create_records_df,
    collect_rows,
)
from waybill.learning.baskets import mine_frequent_itemsets, build_shipment_baskets
from waybill.model import DELIVERED, EN_ROUTE, RETURNED, SHIPPED
from waybill.plans import carriers, network, shipments, volume

MONDAY = date(2025, 3, 31)
FIELDS = ("tracking_id", "hours", "shipment_status", "carrier", "destination_code")


def scans(spark, *rows):
    """Build an events DataFrame with sequential offsets from tuples of the leading ``FIELDS``."""
    return create_events_df(
        spark, [event(n, **dict(zip(FIELDS, row))) for n, row in enumerate(rows)]
    )


def test_top_events_break_offset_ties_by_topic_and_partition(spark):
    tied = [
        event(5, 99, topic=t, partition_id=p) for t, p in [("a", 0), ("B", 2), ("B", 1)]
    ]
    rows = [event(2**32 + n, hours=-n) for n in range(19)] + tied + [event(4)]
    top_events = volume.get_top_events_by_offset(
        create_events_df(spark, rows)
    ).collect()
    assert [row.kafka_offset for row in top_events] == [
        *range(2**32 + 18, 2**32 - 1, -1),
        5,
    ]
    assert top_events[-1][:2] == ("B", 1)


def test_status_transitions_use_later_carrier_and_skip_null_statuses(spark):
    events = scans(
        spark,
        ("A", 0, SHIPPED, "COR"),
        ("A", 1, None, "COR"),
        ("A", 3, EN_ROUTE, "DHL"),
        ("A", 3, EN_ROUTE, None),
        ("B", 0, SHIPPED),
        ("B", 2, EN_ROUTE, "DHL"),
        ("C", 0, SHIPPED),
        ("C", 0.5, DELIVERED, "DHL"),
        (None, 9, DELIVERED, "DHL"),
    )
    assert collect_rows(carriers.compute_status_transitions(events)) == [
        (None, EN_ROUTE, EN_ROUTE, 1, 1.0, 0.0, 0.0),
        ("DHL", SHIPPED, DELIVERED, 1, 1 / 3, 0.5, 0.5),
        ("DHL", SHIPPED, EN_ROUTE, 2, 2 / 3, 2.5, 3.0),
    ]


def test_cohorts_group_by_first_carrier_and_week_starting_monday(spark):
    events = scans(
        spark,
        ("A", 0, SHIPPED),
        ("A", 1, DELIVERED, "DHL"),
        ("A", 200, RETURNED, "COR"),
        ("B", 143.99, DELIVERED, "DHL"),
        ("B", 150, None, "DHL"),
        ("C", 144, "LOST", "DHL"),
        ("D", 0),
    )
    assert collect_rows(carriers.build_scorecard(events)) == [
        (None, MONDAY, 1, 0, 0, 1, 0, None),
        ("DHL", MONDAY, 2, 1, 1, 0, 1, 0.5),
        ("DHL", date(2025, 4, 7), 1, 0, 0, 1, 0, None),
    ]


def test_transit_percentiles_are_not_interpolated(spark):
    rows = [(f"S{n}", 0, SHIPPED, "COR") for n in range(1, 11)]
    rows += [(f"S{n}", n, DELIVERED, "DHL", "LON") for n in range(1, 11)]
    edge_cases = [
        ("A", 0, DELIVERED),
        ("A", 0, SHIPPED),
        ("A", 4, DELIVERED),
        ("A", 6, DELIVERED),
    ]
    assert collect_rows(
        carriers.compute_transit_times(
            scans(spark, *rows, *edge_cases, ("B", 1, SHIPPED))
        )
    ) == [
        (None, None, 1, 4.0, 4.0, 4.0),
        ("DHL", "LON", 10, 5.5, 5.0, 9.0),
    ]


def test_backlog_closes_each_shipment_once_and_allows_same_day_closure(spark):
    events = scans(
        spark,
        ("A", 0),
        ("A", 48, RETURNED, "DHL"),
        ("A", 72, DELIVERED, "COR"),
        ("B", 23.9, SHIPPED, "DHL"),
        ("C", 24, DELIVERED),
    )
    assert collect_rows(carriers.compute_daily_backlog(events)) == [
        (None, date(2025, 4, 2), 1, 1, 0),
        ("DHL", date(2025, 4, 1), 2, 0, 2),
        ("DHL", date(2025, 4, 3), 0, 1, 1),
    ]


def test_top_destinations_are_limited_to_ten_with_shares_of_full_total(spark):
    rows = [(dest, 0, DELIVERED, "DHL", dest) for dest in "ABCDEFGHIJK"] * 2
    rows += [
        ("X", 0, DELIVERED, "DHL", "K"),
        ("Y", 0, SHIPPED, "DHL", "J"),
        ("Z", 0, DELIVERED),
    ]
    assert collect_rows(carriers.get_top_destinations(scans(spark, *rows))) == [
        ("DHL", MONDAY, 1, "K", 2, 2 / 12),
        *(
            ("DHL", MONDAY, rank, dest, 1, 1 / 12)
            for rank, dest in enumerate("ABCDEFGHI", 2)
        ),
    ]


def test_current_state_uses_latest_non_null_value_per_field(spark):
    rows = [
        ("A", 5, None, ""),
        ("A", 2, SHIPPED, "DHL", "LON"),
        ("A", 2, EN_ROUTE),
        ("B", 1),
    ]
    assert collect_rows(shipments.get_current_state(scans(spark, *rows))) == [
        (
            "A",
            EN_ROUTE,
            timestamp_at(2),
            "",
            "LON",
            None,
            None,
            timestamp_at(2),
            timestamp_at(5),
            3,
        ),
        ("B", None, None, None, None, None, None, timestamp_at(1), timestamp_at(1), 1),
    ]


def test_reverting_to_earlier_status_starts_new_period(spark):
    statuses = [(0, SHIPPED), (1, None), (2, SHIPPED), (3, EN_ROUTE), (3, SHIPPED)]
    long_history = [("B", n, EN_ROUTE if n < 70 else DELIVERED) for n in range(100)]
    events = scans(spark, *(("A", *status) for status in statuses), *long_history)
    assert collect_rows(shipments.build_status_periods(events)) == [
        ("A", 1, SHIPPED, timestamp_at(0), timestamp_at(3), False, 2),
        ("A", 2, EN_ROUTE, timestamp_at(3), timestamp_at(3), False, 1),
        ("A", 3, SHIPPED, timestamp_at(3), None, True, 1),
        ("B", 1, EN_ROUTE, timestamp_at(0), timestamp_at(70), False, 70),
        ("B", 2, DELIVERED, timestamp_at(70), None, True, 30),
    ]


def test_shipment_inactive_for_exactly_72_hours_is_not_stalled(spark):
    events = scans(
        spark,
        ("A", 28, SHIPPED),
        ("B", 1, EN_ROUTE, "DHL"),
        ("B", 27.75),
        ("C", 0, DELIVERED),
        (None, 100),
    )
    assert collect_rows(shipments.find_stalled_shipments(events)) == [
        ("B", EN_ROUTE, "DHL", None, timestamp_at(27.75), 72.25)
    ]


def test_event_can_have_multiple_sequence_anomalies(spark):
    events = scans(
        spark,
        ("A", 0, EN_ROUTE, "DHL"),
        ("A", 1, DELIVERED),
        ("A", 1, SHIPPED, "COR"),
        ("A", 2, DELIVERED, "COR"),
        ("A", 3),
    )
    assert collect_rows(
        shipments.find_sequence_anomalies(events), "kafka_offset", "anomaly"
    ) == [
        (1, "end_without_start"),
        (2, "after_end"),
        (2, "carrier_change"),
        (2, "step_back"),
    ]


def test_cube_grouping_level_distinguishes_null_carrier_from_subtotal(spark):
    rows = [
        event(n, tracking_id="A", carrier="DHL", message_size_bytes=5) for n in (0, 1)
    ]
    rows += [event(2, tracking_id="A"), event(3, kafka_timestamp=None)]
    day = date(2025, 4, 1)
    expected_by_level = {
        0: [(None, None, 1, 0, 0), (day, None, 1, 1, 0), (day, "DHL", 2, 1, 10)],
        2: [(None, None, 1, 0, 0), (day, None, 3, 1, 10)],
        4: [(None, None, 2, 1, 0), (None, "DHL", 2, 1, 10)],
        6: [(None, None, 4, 1, 10)],
    }
    assert collect_rows(
        volume.build_volume_cube(create_events_df(spark, rows)).drop("shipment_status")
    ) == [
        (level, *row) for level in range(8) for row in expected_by_level[level // 2 * 2]
    ]


def test_size_buckets_start_at_powers_of_two(spark):
    rows = [
        event(n, message_size_bytes=size)
        for n, size in enumerate([None, 0, 1, 4, 7, 8])
    ]
    rows.append(event(0, topic="idle", tracking_id="A", message_size_bytes=0))
    assert collect_rows(
        volume.profile_payload_sizes(create_events_df(spark, rows))
    ) == [
        ("idle", 0, 1, 0, 0, 0, None),
        ("scans", None, 1, None, None, 1, None),
        ("scans", 0, 1, 0, 0, 1, 0.0),
        ("scans", 1, 1, 1, 1, 1, 0.05),
        ("scans", 4, 2, 11, 7, 2, 0.55),
        ("scans", 8, 1, 8, 8, 1, 0.4),
    ]


def test_volume_at_exactly_four_times_baseline_is_not_anomalous(spark):
    baseline = {0: 1, 1: 1, 2: 3, 3: 4, 4: 0}
    observed = {0: 7, 1: 8, 2: 0, 3: 0, 4: 3}
    counts = {24 * day + hour: n for day in range(7) for hour, n in baseline.items()}
    counts |= {24 * 7 + hour: n for hour, n in observed.items()} | {167: 50}
    rows = [event(0, hours) for hours, n in counts.items() for _ in range(n)]
    assert collect_rows(
        volume.find_volume_anomalies(create_events_df(spark, rows))
    ) == [
        ("scans", timestamp_at(169), 8, 1, "spike"),
        ("scans", timestamp_at(171), 0, 4, "drop"),
    ]


def test_linked_shipment_groups_include_referenced_ids_without_events(spark):
    references = [
        ("TRAB2", "TRAB10,TRAB2"),
        ("TRAB3", "was TRAB2"),
        ("TRAB2", "TRAB3"),
        (None, "TRAB9"),
    ]
    rows = [
        event(n, tracking_id=source_id, event_message=text)
        for n, (source_id, text) in enumerate(references)
    ]
    assert collect_rows(
        network.group_linked_shipments(create_events_df(spark, rows))
    ) == [
        ("TRAB10", "TRAB10", 3, 1),
        ("TRAB2", "TRAB10", 3, 2),
        ("TRAB3", "TRAB10", 3, 1),
    ]


def test_fastest_routes_require_three_shipments_per_leg_and_break_ties_by_fewest_legs(
    spark,
):
    legs = {
        "XY": [1, 2, 3, 9],
        "YZ": [1, 1, 1],
        "XZ": [3, 3, 3],
        "ZW": [5, 5, 5],
        "WX": [1, 1],
    }
    rows = [
        (f"{stops}{n}", hours, None, None, stop)
        for stops, durations in legs.items()
        for n, duration in enumerate(durations)
        for stop, hours in zip(stops, (0, duration))
    ]
    assert collect_rows(network.find_fastest_routes(scans(spark, *rows))) == [
        ("X", "W", 8 * 3600, 2),
        ("X", "Y", 2 * 3600, 1),
        ("X", "Z", 3 * 3600, 1),
        ("Y", "W", 6 * 3600, 2),
        ("Y", "Z", 1 * 3600, 1),
        ("Z", "W", 5 * 3600, 1),
    ]


def test_frequent_itemsets_use_first_basket_per_shipment_with_min_support_of_five(
    spark,
):
    baskets = ["Jar\x02Cup\x02Pen\x02Cup"] * 5 + ["Box\x02Cup"] * 4 + ["Mat"]
    rows = [
        record(n, payload(f"TRAB{n}", items=items)) for n, items in enumerate(baskets)
    ]
    rows.append(record(99, payload("TRAB9", items="Box\x02Cup"), hours=1))
    itemsets = mine_frequent_itemsets(
        build_shipment_baskets(create_records_df(spark, rows))
    ).toArrow()
    expected = [["Cup", "Jar"], ["Cup", "Jar", "Pen"], ["Cup", "Pen"], ["Jar", "Pen"]]
    assert collect_column(itemsets, "item_set") == expected
    assert set(collect_rows(itemsets, "baskets", "support")) == {(5, 0.5)}
