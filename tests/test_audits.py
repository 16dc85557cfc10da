"""Tests for the live job audits, using cases small enough to verify by hand or by brute force."""

import collections
import random

from eventlake.plans.fleet import audits, car_reports, hindsight
from tests.builders import (
    ABSENT,
    make_assignment,
    make_message,
    make_observation,
    values,
)


def test_peak_backlog_matches_queue_simulation(spark, tables, as_if_huge):
    rng = random.Random(5)
    rows = [
        make_message(i, landed=rng.choice([rng.uniform(0, 3000), rng.gauss(1500, 40)]))
        for i in range(900)
    ]
    arrival_counts = collections.Counter(
        (row["partition_no"], int(row["landed_at"].timestamp()) // 10) for row in rows
    )
    triggers = [trigger for _, trigger in arrival_counts]

    def simulate_peak_backlog(partition: int, cap: int) -> int:
        backlogs = [0]
        for trigger in range(min(triggers), max(triggers) + 1):
            backlogs.append(
                max(backlogs[-1] + arrival_counts[partition, trigger] - cap, 0)
            )
        return max(backlogs)

    report_df = audits.rate_cap_backlog(
        spark, tables.add("enriched_messages", rows).path, caps=[1, 7, 400]
    )
    expected = [
        (partition, cap, simulate_peak_backlog(partition, cap))
        for partition in (0, 1)
        for cap in (1, 7, 400)
    ]
    assert values(report_df, "partition_no", "rate_cap", "peak_backlog") == expected


def test_live_job_applies_weather_correction_only_after_arrival(spark, tables):
    late_arrival = {"received_at": make_message(0, landed=100)["landed_at"]}
    observations = [
        make_observation(1, 0, "rain"),
        make_observation(2, 0, "snow") | late_arrival,
    ]
    tables.add(
        "weather_observations",
        [*observations, make_observation(3, -50, "clear") | late_arrival],
    )
    impact_df = hindsight.late_weather_impact(
        spark,
        tables.add("fleet_messages", [make_message(1, 99), make_message(2, 100)]).path,
    )
    assert values(impact_df, "live_condition", "final_condition") == [
        ("rain", "snow"),
        ("snow", "snow"),
    ]


def test_readings_are_attributed_to_previous_driver_until_backdated_assignment_arrives(
    spark, tables
):
    tables.add(
        "driver_assignments",
        [make_assignment(1, 0, 100), make_assignment(2, 10, 200, recorded=50)],
    )
    pressures = {9: 1, 10: 1, 20: ABSENT, 49: 2.5, 50: 1}
    tables.add(
        "fleet_messages",
        [
            make_message(second, second, pressure=value)
            for second, value in pressures.items()
        ]
        * 2,
    )
    report_df = hindsight.misattributed_readings(spark, tables.path)
    assert values(
        report_df, "message_id", "assumed_driver_id", "driver_id", "alarmed"
    ) == [
        (10, 100, 200, True),
        (20, 100, 200, True),
        (49, 100, 200, False),
    ]


def test_detects_position_jump_between_readings_without_pressure(spark, tables):
    rows = [
        make_message(i, 3 * i, pressure=ABSENT, position=(latitude, "0"))
        for i, latitude in enumerate(["0", "30"])
    ]
    jumps_df = car_reports.position_jumps(
        spark, tables.add("fleet_messages", rows).path
    )
    assert values(jumps_df, "car_id", "positions", "jumps", "cell_changes") == [
        ("7", 2, 1, 1)
    ]


def test_resent_message_counts_in_mean_only_with_non_null_efficiency(spark, tables):
    tables.add(
        "enriched_messages",
        [make_message(i, i, fuel=fuel) for i, fuel in enumerate([40, 40, None, None])],
    )
    assert values(
        audits.resent_messages(spark, tables.path), "message_id", "counts_in_mean"
    ) == [(1, True), (3, False)]
