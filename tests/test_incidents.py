"""Check incident detection against injected events and a brute-force gap search. Generated sales are synthetic."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from tests.inputs import make_dataframe, record
from tillhouse.plans.layers.silver import get_dated_records
from tillhouse.plans.models import daily_trade, incidents
from tillhouse.sources.datasets import read_hub_records

FIRST, LAST = date(2024, 1, 1), date(2024, 12, 31)


def span(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def generate_sales(
    folder: str,
    location: str,
    events: list[tuple[str, date, date]],
    shut_weekday: int | None = None,
) -> list[dict]:
    """Generate a year of about 40 sales per day, some with a null or uppercased location."""
    rng = np.random.default_rng(len(location))
    rows = []
    reason_by_day = {
        day: reason for reason, start, end in events for day in span(start, end)
    }
    for day in span(FIRST, LAST):
        reason, mean_sales = reason_by_day.get(day), 40 * (
            1 + 0.2 * math.sin(day.toordinal() / 58)
        )
        mean_sales *= {"closure": 0, "high_sales": 2.2, "low_sales": 0.3}.get(
            reason, 1
        ) * (day.weekday() != shut_weekday)
        for draws in rng.random((rng.poisson(mean_sales), 3)):
            overrides = {
                "quantity": (
                    "-1"
                    if draws[0] < (0.4 if reason == "many_refunds" else 0.01)
                    else "1"
                ),
                "total_spent": (
                    "?"
                    if draws[1] < (0.8 if reason == "many_repairs" else 0.05)
                    else "1.50"
                ),
                "location": (
                    location
                    if draws[2] < 0.4
                    else location.upper() if draws[2] < 0.5 else None
                ),
            }
            rows.append(
                record(
                    transaction_date=str(day),
                    file_name=f"{folder}{day}.csv",
                    **overrides,
                )
            )
    return rows


def test_each_injected_event_is_reported_once_with_its_date_range(spark):
    quay_events = [
        ("closure", date(2024, 2, 13), date(2024, 2, 13)),
        ("high_sales", date(2024, 3, 12), date(2024, 3, 14)),
        ("closure", date(2024, 4, 9), date(2024, 7, 20)),
        ("many_refunds", date(2024, 9, 3), date(2024, 9, 4)),
        ("many_repairs", date(2024, 9, 19), date(2024, 9, 19)),
        ("low_sales", date(2024, 11, 12), date(2024, 11, 15)),
    ]
    gate_events = [("closure", date(2024, 8, 6), LAST)]
    rows = generate_sales("in/1/", "Quay", quay_events) + generate_sales(
        "in/2/", "Gate 2", gate_events
    )
    rows += generate_sales("in/3/", "Old Park", [], shut_weekday=6)
    rows += [
        record(transaction_date=day, file_name="in/1/x.csv")
        for day in ("2019-05-01", "2031-01-01")
    ]

    detected = (
        incidents.detect_incidents_by_folder(make_dataframe(spark, rows))
        .orderBy("incident_rank")
        .collect()
    )
    expected = [("in/1/", "Quay", *event) for event in quay_events] + [
        ("in/2/", "Gate 2", *event) for event in gate_events
    ]
    assert sorted(row[1:6] for row in detected) == sorted(expected)
    assert all(row.days == len(span(row.first_day, row.last_day)) for row in detected)
    assert [row.incident_rank for row in detected] == list(range(1, len(detected) + 1))
    assert [row.score for row in detected] == sorted(
        (row.score for row in detected), reverse=True
    )


def test_days_before_a_closure_are_not_flagged_as_high_sales(spark):
    closure_date = date(2024, 3, 1)
    rows = [
        record(transaction_date=str(day))
        for day in span(FIRST, closure_date - timedelta(1))
        for _ in range(50)
    ]
    rows += [
        record(location="Park", transaction_date=str(day))
        for day in span(FIRST, date(2024, 5, 1))
    ] * 50
    anomalies = daily_trade.detect_anomalous_days(
        get_dated_records(make_dataframe(spark, rows))
    ).collect()
    assert anomalies and all(
        (row.location, row.reason) == ("Quay", "low_sales") and row.date >= closure_date
        for row in anomalies
    )
    assert min(anomalies, key=lambda row: row.date).expected_sales == pytest.approx(
        50, rel=0.2
    )


def test_sample_hub_closures_match_sales_gaps(spark, medium_dir):
    dated_df = get_dated_records(read_hub_records(spark, medium_dir))
    sale_dates = defaultdict(set)
    for file_name, day in dated_df.select("file_name", "transaction_date").collect():
        sale_dates[file_name[: file_name.rindex("/") + 1]].add(day)
    gaps = {
        (folder, prev_day + timedelta(1), next_day - timedelta(1))
        for folder, days in sale_dates.items()
        for prev_day, next_day in pairwise(sorted(days))
        if (next_day - prev_day).days > 2
        and len(days.intersection(span(prev_day - timedelta(27), prev_day))) > 14
        if next_day <= date(2026, 1, 15)
    }
    detected = incidents.run_hub_incidents(spark, medium_dir).collect()
    closures = {
        (row.folder, row.first_day, row.last_day)
        for row in detected
        if row.reason == incidents.CLOSURE
    }
    assert gaps and gaps <= closures
    assert not any(
        sale_dates[folder].intersection(span(start, end))
        for folder, start, end in closures
    )
    assert {row.reason for row in detected} >= {
        "high_sales",
        "many_refunds",
        "many_repairs",
    }
    assert sum(
        row.days for row in detected if row.reason != incidents.CLOSURE
    ) < 0.1 * sum(map(len, sale_dates.values()))


def test_edge_case_records_produce_valid_incidents(spark, awkward_dir):
    detected = incidents.detect_incidents(
        get_dated_records(read_hub_records(spark, awkward_dir)), min_score=0
    ).collect()
    assert detected and all(
        row.first_day <= row.last_day and math.isfinite(row.score) for row in detected
    )
