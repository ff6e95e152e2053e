"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import pytest

from tillworks.operators import sketches


@pytest.fixture(scope="module")
def orders(spark):
    """Generate enough rows to move every sketch from exact mode into estimation mode."""
    return spark.range(120_000, numPartitions=5).selectExpr(
        "if(id % 101 = 0, NULL, string(id * 7 % 50021)) AS customer_unique_id",
        "CASE WHEN id = 1 THEN 'rare' WHEN id % 3 = 0 THEN 'hot' WHEN id % 17 > 0 "
        "THEN string(id % 7) END AS customer_state",
        "nullif(int(id % 4), 0) AS order_year",
        "id % 10 > 0 AS is_delivered",
        "CAST(1e6 / (1 + id * 31 % 9973) - 150 AS DECIMAL(14,2)) AS total_order_value",
        "nullif(int(id * id % 41), 0) AS days_to_deliver",
        "string(if(id % 2 = 0, id, -int(10000 / (1 + id * 13 % 10007)))) AS product_id",
        "if(id % 3 = 0, NULL, string(int(sqrt(id % 70001)))) AS seller_id",
    )


def test_distinct_buyer_estimates_are_within_five_percent(orders):
    buyers = defaultdict(list)
    non_null_df = orders.dropna(
        subset=["customer_unique_id", "customer_state", "order_year"]
    )
    for row in non_null_df.collect():
        for group_key in product((row.customer_state, None), (row.order_year, None)):
            buyers[group_key].append(row.customer_unique_id)
    estimates = sketches.active_buyers(orders).collect()
    assert len(estimates) == len(buyers)
    for state, year, order_count, estimate in estimates:
        exact = len(set(buyers[state, year]))
        assert order_count == len(buyers[state, year])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantiles_are_observed_values_within_rank_error(orders):
    groups = defaultdict(list)
    for row in orders.filter("is_delivered").collect():
        for metric in ("total_order_value", "days_to_deliver"):
            if row[metric] is not None:
                groups[row.customer_state, metric].append(float(row[metric]))
    estimates = sketches.order_quantiles(orders).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row.customer_state, row.metric])
        assert row.value_count == len(values)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert bisect_left(values, row[name]) <= (quantile + 0.002) * len(values)
            assert bisect_right(values, row[name]) >= (quantile - 0.002) * len(values)


@pytest.mark.parametrize("kind", ["product", "seller"])
def test_reports_all_frequent_ids_and_excludes_rare_ids(orders, kind):
    counts = Counter(row[0] for row in orders.select(f"{kind}_id").dropna().collect())
    total = counts.total()
    estimates = (
        sketches.frequent_products_sellers(orders)
        .filter(f"key_kind = '{kind}'")
        .collect()
    )
    frequent_ids = {key for key, count in counts.items() if count >= 0.005 * total}
    assert frequent_ids and frequent_ids <= {row.key_value for row in estimates}
    for row in estimates:
        assert row.total_items == total
        assert counts[row.key_value] >= 0.003 * total
        assert abs(row.approx_items - counts[row.key_value]) <= 0.001 * total


@pytest.mark.parametrize(
    "estimate",
    [
        sketches.active_buyers,
        sketches.order_quantiles,
        sketches.frequent_products_sellers,
    ],
)
def test_empty_input_returns_no_estimates(orders, estimate):
    assert estimate(orders.limit(0)).collect() == []
