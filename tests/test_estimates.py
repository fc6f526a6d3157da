"""Check approximate and iterative algorithms with no SQL equivalent against brute-force Python references."""

import random
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product
from math import ceil

import pytest
from pyspark.sql.functions import trunc

from tests.compare import assert_rows, collect_sorted_rows
from tests.inputs import make_dataframe, record
from tillhouse.columns import with_double_amounts
from tillhouse.functions.categories import MISSING_MARKERS
from tillhouse.plans.layers.silver import priced_records, read_period_sales
from tillhouse.plans.pricing.outliers import compute_clipped_price_stats
from tillhouse.plans.quality.spelling import group_spelling_variants
from tillhouse.plans.reports.totals import (
    estimate_distinct_transactions,
    estimate_ticket_quantiles,
)
from tillhouse.plans.steps.cleaning import run_group_median
from tillhouse.sources.datasets import read_records


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def quantile_rank_error(
    values: list[float], estimate: float, probability: Fraction
) -> int:
    """Return the minimum rank distance between the estimate and the exact quantile. The estimate must be in `values`."""
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    target_rank = ceil(probability * len(sorted_values))
    assert min_rank <= max_rank
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_approx_distinct_transactions_are_within_five_percent(spark, data_dir):
    sales = read_period_sales(spark, data_dir)
    rows = collect_sorted_rows(
        sales.select("location", trunc("transaction_date", "month"), "transaction_id")
    )
    ids = group_by_key(
        (key, id)
        for location, month, id in rows
        for key in product((location, None), (month, None))
    )
    estimates = collect_sorted_rows(estimate_distinct_transactions(sales))
    assert Counter(row[:2] for row in estimates) == Counter(ids.keys())
    for location, month, id_count, distinct_count in estimates:
        valid_ids = [
            id for id in ids[location, month] if id not in (None, *MISSING_MARKERS)
        ]
        assert id_count == len(valid_ids)
        assert distinct_count == pytest.approx(len(set(valid_ids)), rel=0.05)


def test_ticket_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sales = read_period_sales(spark, data_dir)
    amounts = collect_sorted_rows(
        with_double_amounts(sales.select("location", "total_spent"))
    )
    totals = group_by_key(
        (key, total) for location, total in amounts for key in (location, None)
    )
    estimates = collect_sorted_rows(estimate_ticket_quantiles(sales))
    assert Counter(row[0] for row in estimates) == Counter(totals.keys())
    for location, count, *quantiles in estimates:
        assert count == len(totals[location]) and quantiles == sorted(quantiles)
        for percentile, estimate in zip((50, 90, 99), quantiles):
            assert quantile_rank_error(
                totals[location], estimate, Fraction(percentile, 100)
            ) <= ceil(count / 200)


def test_approx_median_prices_are_within_rank_tolerance(spark, data_dir):
    prices = group_by_key(
        collect_sorted_rows(
            with_double_amounts(
                priced_records(read_records(spark, data_dir)).select(
                    "item", "price_per_unit"
                )
            )
        )
    )
    medians = dict(collect_sorted_rows(run_group_median(spark, data_dir)))
    assert medians.keys() == prices.keys()
    for item, median in medians.items():
        assert (
            quantile_rank_error(prices[item], median, Fraction(1, 2))
            <= len(prices[item]) // 5_000
        )


def reference_sigma_clip(prices: list[Fraction]) -> tuple:
    remaining, iterations = prices, 0
    while True:
        mean = sum(remaining) / len(remaining)
        squared_threshold = (
            Fraction("3.09") ** 2
            * sum((price - mean) ** 2 for price in remaining)
            / len(remaining)
        )
        inliers = [
            price for price in remaining if (price - mean) ** 2 <= squared_threshold
        ]
        if len(inliers) == len(remaining):
            return (
                len(prices),
                len(remaining),
                iterations,
                float(mean),
                float(min(remaining)),
                float(max(remaining)),
            )
        remaining, iterations = inliers, iterations + 1


def assert_clipping_matches_reference(raw) -> list[tuple]:
    prices = group_by_key(
        collect_sorted_rows(priced_records(raw).select("item", "price_per_unit"))
    )
    expected = [
        (item, *reference_sigma_clip([Fraction(price) for price in values]))
        for item, values in prices.items()
    ]
    assert_rows(with_double_amounts(compute_clipped_price_stats(raw)), expected)
    return expected


def test_clipped_price_stats_match_reference(spark, data_dir):
    assert_clipping_matches_reference(read_records(spark, data_dir))


def test_sigma_clipping_iterates_until_convergence(spark):
    geometric_rows = [
        record(item="Ladder", price_per_unit=str(price))
        for price in [1] * 20 + [5**power for power in range(1, 16)]
    ]
    constant_rows = [
        record(item="Level", price_per_unit=price) for price in ["0.1", "0.10"] * 15
    ]
    geometric_stats, constant_stats = assert_clipping_matches_reference(
        make_dataframe(spark, geometric_rows + constant_rows)
    )
    assert (geometric_stats[3], constant_stats[3]) == (15, 0)


def one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) < 5 or len(longer) > 60:
        return False
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def assert_groups_match_reference(raw) -> None:
    counts = Counter(
        item.strip(" ") for (item,) in collect_sorted_rows(raw.select("item").dropna())
    )
    normalized = {
        name: unicodedata.normalize("NFC", name).lower()
        for name in counts
        if name not in ("", *MISSING_MARKERS)
    }
    groups = {name: {name} for name in normalized}
    for left, right in combinations(normalized, 2):
        if normalized[left] == normalized[right] or one_edit_apart(
            normalized[left], normalized[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (name, counts[name], min(group, key=lambda n: (-counts[n], n)), len(group))
        for name, group in groups.items()
    ]
    assert_rows(group_spelling_variants(raw), expected)


def test_spelling_groups_match_reference(spark, data_dir):
    assert_groups_match_reference(read_records(spark, data_dir))


def test_spelling_groups_handle_transitive_matches_and_length_limits(spark):
    rng = random.Random(0)
    random_names = [
        "".join(rng.choices("abCé\U0001f950", k=rng.randint(4, 7))) for _ in range(700)
    ]
    chain = ["x" * length for length in range(3, 63)]
    variants = ["Café Latte", "Cafe\u0301 latte", "Cafe Latet", "Cafe Latte "]
    assert_groups_match_reference(
        make_dataframe(
            spark, [record(item=name) for name in random_names + chain + variants]
        )
    )
