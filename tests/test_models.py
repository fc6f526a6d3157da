"""Check models against reference solutions, held-out records and injected anomalies. Generated sales are synthetic."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import median, median_low

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from tests.compare import assert_rows, collect_sorted_rows
from tests.inputs import make_dataframe, record
from tillhouse.functions.dates import NATIONAL_HOLIDAYS
from tillhouse.plans.layers.silver import get_dated_records, priced_records
from tillhouse.plans.models import daily_trade, imputation, price_effects, segments
from tillhouse.settings import REPORT_PERIOD
from tillhouse.sources.datasets import read_records


@pytest.fixture(params=["small_dir", "medium_dir"])
def raw(request, spark):
    return read_records(spark, request.getfixturevalue(request.param))


@pytest.fixture
def awkward(spark, awkward_dir):
    return read_records(spark, awkward_dir)


def training_prices(raw) -> list[tuple[str, float]]:
    train_df = priced_records(raw).filter(~imputation.is_held_out())
    return collect_sorted_rows(
        train_df.select("item", col("price_per_unit").cast("double"))
    )


def test_price_imputation_beats_median_baseline_on_held_out_records(raw):
    train_rows = training_prices(raw)
    medians = {
        item: median_low(price for name, price in train_rows if name == item)
        for item in dict(train_rows)
    }
    global_median = median_low(price for _, price in train_rows)
    predictions_df, score = imputation.predict_missing_prices(raw)
    predictions = predictions_df.collect()
    held_out = [row for row in predictions if row.known_price is not None]
    assert (
        len(held_out)
        == priced_records(raw).count() - len(train_rows)
        < len(predictions)
    )
    assert all(math.isfinite(row.predicted_price) for row in predictions)
    baseline_error = median(
        abs(medians.get(row.item, global_median) - row.known_price) for row in held_out
    )
    assert (
        median(abs(row.predicted_price - row.known_price) for row in held_out)
        <= 0.8 * baseline_error
    )
    assert (score.held_out, score.baseline) == (
        len(held_out),
        pytest.approx(baseline_error),
    )


def test_item_imputation_beats_mode_baseline_on_held_out_records(raw):
    item_counts = Counter(item for item, _ in training_prices(raw))
    predictions_df, score = imputation.predict_missing_items(raw)
    predictions = predictions_df.collect()
    held_out = [row for row in predictions if row.known_item is not None]
    assert 0 < len(held_out) < len(predictions) and all(
        row.predicted_item in item_counts for row in predictions
    )
    baseline_correct = sum(
        row.known_item == item_counts.most_common(1)[0][0] for row in held_out
    )
    model_correct = sum(row.predicted_item == row.known_item for row in held_out)
    assert model_correct >= 2 * baseline_correct
    assert (score.model, score.baseline) == pytest.approx(
        (model_correct / len(held_out), baseline_correct / len(held_out))
    )


@pytest.mark.parametrize(
    ("predict", "hidden", "known"),
    [
        (imputation.predict_missing_prices, "price_per_unit", "known_price"),
        (imputation.predict_missing_items, "item", "known_item"),
    ],
)
def test_held_out_values_do_not_leak_into_predictions(awkward, predict, hidden, known):
    is_valid_held_out = (
        col(hidden).isin("1.5", "1.50", "4.25", "Tea", "Soup")
        & imputation.is_held_out()
    )
    perturbed_input = awkward.withColumn(
        hidden, when(is_valid_held_out, "77").otherwise(col(hidden))
    )
    original_df = predict(awkward).rows
    perturbed_df = predict(perturbed_input).rows
    assert collect_sorted_rows(original_df.select(known)) != collect_sorted_rows(
        perturbed_df.select(known)
    )
    assert collect_sorted_rows(original_df.drop(known)) == collect_sorted_rows(
        perturbed_df.drop(known)
    )


def test_predictions_are_null_without_training_data(spark):
    held_out = make_dataframe(spark, [record(ingest_datetime=datetime(2025, 6, 5))])
    assert_rows(
        imputation.predict_missing_prices(held_out).rows.select("predicted_price"),
        [(None,)],
    )
    assert_rows(
        imputation.predict_missing_items(held_out).rows.select("predicted_item"),
        [(None,)],
    )


def least_squares_levels(sales: list[tuple[str, str, float]]) -> list[tuple]:
    """Fit reference price levels per location by least squares.

    Scaling the location columns by 1 / sqrt(record count) gives the minimum-norm solution a weighted mean of zero.
    """
    items, locations, prices = zip(*sales)
    names, location_index, counts = np.unique(
        np.array(locations, object), return_inverse=True, return_counts=True
    )
    matrix = np.column_stack(
        [np.eye(len(names))[location_index] / np.sqrt(counts), np.log(prices)]
    )
    for item in set(items):
        item_mask = np.array(items, object) == item
        matrix[item_mask] -= matrix[item_mask].mean(axis=0)
    effects = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1], rcond=1e-9)[0] / np.sqrt(
        counts
    )
    return list(zip(names, counts.tolist(), np.exp(effects).tolist()))


def assert_levels_match_least_squares(raw) -> None:
    priced_df = priced_records(raw)
    valid_df = priced_df.filter("price_per_unit > 0 AND location <> 'Unknown'")
    expected = least_squares_levels(
        collect_sorted_rows(
            valid_df.select("item", "location", col("price_per_unit").cast("double"))
        )
    )
    actual = sorted(
        collect_sorted_rows(price_effects.fit_location_price_levels(priced_df))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-8
    )


def test_price_levels_handle_edge_case_records(awkward):
    assert_levels_match_least_squares(awkward)


def test_price_levels_handle_disconnected_store_groups(spark):
    chain = [
        (f"item {n}", f"chain {n + step}", 2 + n + step / 2)
        for n in range(7)
        for step in (0, 1, 1)
    ]
    sales = [
        *chain,
        ("x", "pair 1", 1),
        ("x", "pair 2", 4),
        ("own", "loner", 9),
        ("own", "loner", 1),
    ]
    rows = [
        record(item=item, location=location, price_per_unit=str(price))
        for item, location, price in sales
    ]
    assert_levels_match_least_squares(make_dataframe(spark, rows))


def assert_valid_segments(profiles) -> None:
    stores = sorted(
        profiles.collect(), key=lambda row: (row.weekend_share, row.location)
    )
    points = np.array(
        [[row[name] for name in segments.WEEKDAY_SHARE_COLUMNS] for row in stores]
    )
    assignments = {
        row.location: row for row in segments.cluster_profiles(profiles).collect()
    }
    labels = np.array([assignments[row.location].segment for row in stores])
    distances = np.array([assignments[row.location].distance for row in stores])
    assert set(labels) <= {1, 2, 3, 4} and len(set(labels)) >= min(
        4, len(np.unique(points, axis=0))
    )

    centroid_distances = {
        label: np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
        for label in set(labels)
    }
    assert distances == pytest.approx(
        [centroid_distances[label][index] for index, label in enumerate(labels)],
        abs=1e-12,
    )
    assert all(
        (distances <= other + 0.001).all() for other in centroid_distances.values()
    )
    baseline_sse = sum(
        ((part - part.mean(axis=0)) ** 2).sum()
        for part in np.array_split(points, 4)
        if len(part)
    )
    assert (distances**2).sum() <= baseline_sse + 1e-12


def test_clustering_produces_valid_segments(raw):
    assert_valid_segments(
        segments.build_weekday_profiles(get_dated_records(raw), REPORT_PERIOD)
    )


@pytest.mark.parametrize("busiest", [[0] * 12 + [1, 2, 3], [0, 0, 0, 0, 0], [0, 6]])
def test_clustering_handles_few_distinct_profiles(spark, busiest):
    store_days = [
        (f"store {n}", 1 + weekday) for n, weekday in enumerate(busiest)
    ] * 2 + [("store 0", 1)]
    rows = [
        record(location=store, transaction_date=f"2024-01-{day}")
        for store, day in store_days
    ]
    assert_valid_segments(
        segments.build_weekday_profiles(
            get_dated_records(make_dataframe(spark, rows)), REPORT_PERIOD, min_records=2
        )
    )


def test_forecast_beats_seasonal_naive_baseline(raw):
    dated_df = get_dated_records(raw)
    counts = Counter(
        collect_sorted_rows(
            dated_df.filter("location <> 'Unknown'").select(
                "location", "transaction_date"
            )
        )
    )
    stores = {
        store for store, day in counts if date(2025, 11, 3) <= day <= date(2025, 11, 30)
    }
    forecast_days = [date(2025, 12, 1) + timedelta(offset) for offset in range(28)]
    forecasts = daily_trade.forecast_sales(dated_df).rows
    assert_rows(
        forecasts.drop("forecast"),
        [
            (
                store,
                day,
                counts[store, day],
                counts[store, date(2025, 11, 24 + day.weekday())],
            )
            for store in stores
            for day in forecast_days
        ],
    )
    rows = forecasts.collect()
    assert all(0 <= row.forecast < math.inf for row in rows)
    assert sum((row.forecast - row.actual) ** 2 for row in rows) < sum(
        (row.baseline - row.actual) ** 2 for row in rows
    )


@pytest.mark.parametrize(
    ("odd_days", "their_sales"),
    [(range(9, 10), 5_000), (range(8, 40), 0)],
    ids=["one spike", "a pause that has ended"],
)
def test_forecast_is_robust_to_transient_anomalies(spark, odd_days, their_sales):
    rows = []
    for lag_days in range(120):
        day = daily_trade.FORECAST_CUTOFF - timedelta(lag_days)
        rows += [record(transaction_date=str(day))] * (
            their_sales if lag_days in odd_days else 60
        )
    forecasts = daily_trade.forecast_sales(
        get_dated_records(make_dataframe(spark, rows))
    ).rows
    assert forecasts.agg(avg("forecast")).first()[0] == pytest.approx(60, rel=0.15)


def test_forecast_does_not_use_data_after_cutoff(awkward):
    dated_df = get_dated_records(awkward)
    history_df = dated_df.filter(col("transaction_date") <= daily_trade.FORECAST_CUTOFF)
    expected = collect_sorted_rows(
        daily_trade.forecast_sales(history_df).rows.drop("actual")
    )
    assert expected
    assert_rows(daily_trade.forecast_sales(dated_df).rows.drop("actual"), expected)


def test_detects_injected_anomalies_and_ignores_weekends_holidays_and_seasonality(
    spark,
):
    injected = {date(2024, 3, 12): "high_sales", date(2024, 5, 22): "low_sales"}
    injected |= {date(2024, 7, 3): "many_refunds", date(2024, 9, 19): "many_repairs"}
    rng, rows = np.random.default_rng(0), []
    for day in (date(2024, 1, 1) + timedelta(offset) for offset in range(366)):
        is_sunday_or_holiday = (
            day.weekday() == 6 or (day.month, day.day) in NATIONAL_HOLIDAYS
        )
        mean_sales = (15 if is_sunday_or_holiday else 50) * (
            1 + 0.4 * math.sin(day.toordinal() / 58)
        )
        event = injected.get(day)
        for _ in range(
            rng.poisson(mean_sales * {"high_sales": 3, "low_sales": 0}.get(event, 1))
        ):
            quantity = (
                "-1"
                if rng.random() < (0.5 if event == "many_refunds" else 0.01)
                else "1"
            )
            total = (
                None
                if rng.random() < (0.8 if event == "many_repairs" else 0.05)
                else "1.50"
            )
            rows.append(
                record(quantity=quantity, total_spent=total, transaction_date=str(day))
            )
    rows += [record(location="Qauy", transaction_date="2024-03-01")] * 40

    anomalies = (
        daily_trade.detect_anomalous_days(
            get_dated_records(make_dataframe(spark, rows))
        )
        .orderBy("day_rank")
        .collect()
    )
    assert {row.date: row.reason for row in anomalies[:4]} == injected
    assert [row.day_rank for row in anomalies] == list(range(1, len(anomalies) + 1))
    assert [row.score for row in anomalies] == sorted(
        (row.score for row in anomalies), reverse=True
    )
    assert len(anomalies) <= 7 and all(row.score < 4 for row in anomalies[4:])


def generate_steady_sales(
    location: str, start: date, end: date, daily_sales: int, overrides: dict[date, int]
) -> list[dict]:
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [
        record(location=location, transaction_date=str(day))
        for day in days
        for _ in range(overrides.get(day, daily_sales))
    ]


def test_detects_anomalies_at_date_boundaries_in_new_stores_and_after_permanent_closure(
    spark,
):
    start = date(2023, 12, 1)
    end = date(2026, 1, 15)
    closure_date = date(2025, 3, 10)
    spikes = {date(2023, 12, 12): 70, date(2026, 1, 9): 70}
    rows = generate_steady_sales(
        "Quay", start, end, 20, spikes
    ) + generate_steady_sales("Park", date(2025, 1, 10), closure_date, 40, {})
    rows += generate_steady_sales(
        "New", date(2026, 1, 7), end, 20, {date(2026, 1, 13): 90}
    )
    rows += [record(location="Quay", transaction_date="2031-01-01")]
    anomalies = {
        (row.location, row.date): row.reason
        for row in daily_trade.detect_anomalous_days(
            get_dated_records(make_dataframe(spark, rows))
        ).collect()
    }
    assert {
        day: reason
        for (location, day), reason in anomalies.items()
        if location == "Quay" and day <= end
    } == dict.fromkeys(spikes, "high_sales")
    assert anomalies["New", date(2026, 1, 13)] == "high_sales"
    assert anomalies["Park", closure_date + timedelta(1)] == "low_sales"
    assert not any(end < day < date(2031, 1, 1) for _, day in anomalies)


def test_forecast_uses_full_history(spark):
    recent_sales = generate_steady_sales(
        "Quay", date(2025, 10, 1), daily_trade.FORECAST_CUTOFF, 10, {}
    )
    monday_spikes = {date(2024, 3, 4) + timedelta(weeks=week): 25 for week in range(8)}
    old_sales = generate_steady_sales(
        "Quay", date(2024, 3, 1), date(2024, 4, 28), 10, monday_spikes
    )

    def forecast_first_monday(rows: list[dict]) -> float:
        return (
            daily_trade.forecast_sales(get_dated_records(make_dataframe(spark, rows)))
            .rows.orderBy("date")
            .first()
            .forecast
        )

    assert (
        forecast_first_monday(old_sales + recent_sales)
        > forecast_first_monday(recent_sales) * 1.05
    )


def test_unseen_item_falls_back_to_global_lower_median(spark):
    model = imputation.PriceModel(
        priced_records(
            make_dataframe(spark, [record(price_per_unit=price) for price in "19"])
        )
    )
    assert (
        model.predict(priced_records(make_dataframe(spark, [record(item="Unseen")])))
        .first()
        .baseline_price
        == 1
    )


def test_solver_raises_when_it_cannot_converge(spark):
    prices = {
        ("Tea", "Quay"): "1.1",
        ("Tea", "Park"): "1.7",
        ("Bun", "Quay"): "2.3",
        ("Bun", "Park"): "2.9",
    }
    rows = [
        record(item=item, location=location, price_per_unit=price)
        for (item, location), price in prices.items()
    ]
    with pytest.raises(ArithmeticError, match="stall"):
        price_effects.fit_location_price_levels(
            priced_records(make_dataframe(spark, rows)), tolerance=-1.0
        )
