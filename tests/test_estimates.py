"""Validate price indexes against dense regressions and sketches against exact counts."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from deedflow.plans import AS_OF
from deedflow.plans.market.queries import mix_adjusted_index, repeat_sales_index
from deedflow.plans.sketches import estimates, queries
from deedflow.warehouse.models import valid_sales
from tests.brute_force import fit_period_effects
from tests.compare import assert_same_rows, expected_rows, run_sql
from tests.made_up import raw_rows, sale


@pytest.fixture(params=["small_data", "awkward_data"])
def little_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def compute_expected_index(observations):
    return [
        (period, count, None if log_level is None else 100 * math.exp(log_level))
        for period, count, log_level in fit_period_effects(observations)
    ]


def group_by_district_and_year(rows):
    groups = defaultdict(list)
    for district, year, value in rows:
        groups[district, year].append(value)
        groups[district, None].append(value)
    return groups


def assert_within_one_percentile(result_df, groups, percentiles):
    rows = result_df.collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, p) for key in groups for p in percentiles]
    )
    for district, year, percentile, count, price in rows:
        prices = sorted(groups[district, year])
        low_rank = bisect_left(prices, price)
        high_rank = bisect_right(prices, price)
        assert count == len(prices) and low_rank < high_rank
        assert (
            100 * low_rank <= (percentile + 1) * count
            and 100 * high_rank >= (percentile - 1) * count
        )


def test_repeat_sales_index_matches_least_squares_fit(spark, little_data):
    quarters = (
        "date_trunc('quarter', bought_on)::DATE, date_trunc('quarter', sold_on)::DATE"
    )
    sql = f"SELECT {quarters}, price_ratio FROM result"
    pairs = expected_rows(little_data, "repeat_sale_pairs", sql)
    observations = [
        observation
        for pair_id, (buy_quarter, sell_quarter, ratio) in enumerate(pairs)
        if buy_quarter != sell_quarter
        for observation in (
            (pair_id, buy_quarter, 0.0),
            (pair_id, sell_quarter, math.log(ratio)),
        )
    ]
    assert_same_rows(
        repeat_sales_index(spark, little_data), compute_expected_index(observations)
    )


def test_mix_adjusted_index_matches_least_squares_fit(spark, little_data):
    sql = """
        SELECT (postcode, property_type), transaction_month_start, ln(price::DOUBLE) FROM result
        WHERE ppd_category_type = 'A' AND postcode != '' AND property_type IN ('D', 'S', 'T', 'F')
    """
    expected = compute_expected_index(expected_rows(little_data, "valid_sales", sql))
    assert_same_rows(mix_adjusted_index(spark, little_data), expected)


def test_approx_percentiles_are_observed_prices_within_rank_tolerance(spark, data):
    sql = "SELECT district, transaction_year, price FROM result"
    sales = expected_rows(data, "valid_sales", sql)
    result_df = queries.approx_price_quantiles(spark, data)
    assert_within_one_percentile(
        result_df, group_by_district_and_year(sales), (10, 25, 50, 75, 90, 99)
    )


def test_percentiles_handle_prices_exceeding_double_precision(spark):
    prices = [(None, 10**37 + i) for i in range(9)]
    prices += [(None, 5), ("EAST", 7), ("WEST", 10**38 - 1)]
    raw_df = raw_rows(
        spark, *[sale("1", district=name, price=str(price)) for name, price in prices]
    )
    result_df = estimates.estimate_price_percentiles(
        valid_sales(raw_df, AS_OF), (0, 10, 50, 99)
    )
    groups = group_by_district_and_year((name, 2025, price) for name, price in prices)
    assert_within_one_percentile(result_df, groups, (0, 10, 50, 99))


def test_approx_distinct_property_counts_are_within_five_percent(spark, data):
    sql = "SELECT district, transaction_year, (postcode, paon, saon) FROM result"
    groups = group_by_district_and_year(expected_rows(data, "valid_sales", sql))
    rows = queries.approx_distinct_properties(spark, data).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(sales)) for key, sales in groups.items()]
    )
    for district, year, _, estimate in rows:
        exact = len(set(groups[district, year]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("order", ["frequent first", "frequent last", "shuffled"])
def test_frequent_address_error_bounds_hold_for_any_input_order(spark, order):
    addresses = (
        [(None, None, None)] * 900 + [("", None, None)] * 600 + [("A", '"', "É")] * 500
    )
    addresses += [("B", "1", None)] * 249 + [("C", str(i), None) for i in range(47_751)]
    if order == "frequent last":
        addresses.reverse()
    if order == "shuffled":
        random.Random(0).shuffle(addresses)
    df = spark.createDataFrame(addresses, "postcode STRING, paon STRING, saon STRING")
    approx = {
        row[:3]: row.approx_rows
        for row in estimates.find_frequent_addresses(df, 100).collect()
    }
    exact = Counter(addresses)
    assert set(approx) == {address for address, count in exact.items() if count >= 500}
    assert all(abs(count - exact[address]) <= 250 for address, count in approx.items())


def test_frequent_addresses_query_is_within_error_bounds(spark, data):
    sql = "SELECT postcode, paon, saon FROM result"
    exact = Counter(expected_rows(data, "stg_price_paid", sql))
    rows = queries.approx_frequent_addresses(spark, data).collect()
    approx = {row[:3]: row.approx_rows for row in rows}
    tolerance = exact.total() / 4000
    assert {
        address for address, count in exact.items() if count >= 2 * tolerance
    } <= set(approx)
    for address, count in approx.items():
        assert abs(count - exact[address]) <= tolerance <= exact[address]


def test_id_screen_has_no_false_negatives(spark, data):
    _, ids = run_sql(
        data,
        """SELECT transaction_id, count(*),
            transaction_id IN (SELECT transaction_id FROM price_paid_raw)
        FROM monthly_changes WHERE transaction_id IS NOT NULL GROUP BY transaction_id""",
    )
    rows = queries.approx_id_screen(spark, data).collect()
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in ids])
    stored_ids = {key for key, _, is_stored in ids if is_stored}
    flagged_ids = {row.transaction_id for row in rows if row.maybe_stored is not False}
    assert stored_ids <= flagged_ids
    assert len(flagged_ids - stored_ids) <= max(5, 0.01 * (len(ids) - len(stored_ids)))
