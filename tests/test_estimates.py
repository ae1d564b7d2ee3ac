"""Tests that sketch-based estimates match the exact results within their error bounds."""

import bisect

import pytest
from pyspark.sql import functions as F

from orderloom.plans import definitions as sql
from orderloom.plans import estimates, notes
from orderloom.reports.estimates import (
    estimate_city_reach,
    build_monthly_customer_sketches,
    estimate_trailing_year_customers,
)
from orderloom.reports.notes import find_frequent_tokens
from orderloom.schemas import NOTE_LINES
from orderloom.sources.tables import read_lines, read_orders
from tests.support import assert_rows_equal, connect_duckdb, make_df, get_test_data_dir


@pytest.fixture(params=["given", "odd", "empty"])
def data_dir(request):
    return (
        get_test_data_dir("sf0.1")
        if request.param == "given"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def near(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2)


def test_city_customer_and_product_estimates_are_within_tolerance(spark, data_dir):
    query = f"SELECT city, count(*), count(DISTINCT customer_id), count(DISTINCT product_id) FROM {sql.ORDER_LINES_JOIN} GROUP BY 1"
    exact = connect_duckdb(data_dir).sql(query).fetchall()
    estimated = estimates.approx_city_customers(spark, data_dir).collect()
    assert {city: metrics for city, *metrics in estimated} == {
        city: [line_count, near(customers), near(products)]
        for city, line_count, customers, products in exact
    }


def test_city_reach_avoids_join_explosion_on_skewed_order(spark):
    df = spark.range(300_000).selectExpr(
        "id div 300000 order_id", "id product_id", "id customer_id", "'Ostby' city"
    )
    assert estimate_city_reach(df, df).collect() == [
        ("Ostby", 300_000**2, near(300_000), near(300_000))
    ]


def test_bill_percentiles_are_input_values_within_rank_error(spark, data_dir):
    query = f"""
        SELECT {sql.month("bill_date")}, list_sort(list({sql.bill("total_price")}))
        FROM order_lines WHERE total_price IS NOT NULL GROUP BY 1
    """
    bills_by_month = dict(connect_duckdb(data_dir).sql(query).fetchall())
    estimated = estimates.approx_bill_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(bills_by_month)
    for month, count, *percentiles in estimated:
        bills = bills_by_month[month]
        assert count == len(bills)
        for quantile, bill in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = bisect.bisect_left(bills, bill) + 1
            max_rank = bisect.bisect_right(bills, bill)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_trailing_year_counts_returning_customers_once(spark, data_dir):
    query = f"""
        WITH active AS (
            SELECT DISTINCT state, {sql.month("order_date")} AS month, customer_id
            FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        )
        SELECT m.state, m.month, count(*) FILTER (a.month = m.month), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT state, month FROM active) m
        JOIN active a ON a.state IS NOT DISTINCT FROM m.state AND date_diff('month', a.month, m.month) BETWEEN 0 AND 11
        GROUP BY 1, 2
    """
    expected = {
        row[:2]: tuple(map(near, row[2:]))
        for row in connect_duckdb(data_dir).sql(query).fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_rolling_customers(spark, data_dir).collect()
    } == expected


def test_frequent_tokens_are_complete_and_within_error_bounds(spark, data_dir):
    exact = {
        token: count
        for token, count, *_ in connect_duckdb(data_dir)
        .sql(notes.TOKEN_FREQUENCIES_SQL)
        .fetchall()
    }
    total = sum(exact.values())
    estimated = dict(notes.approx_frequent_tokens(spark, data_dir).collect())
    assert {token for token, count in exact.items() if count >= 0.005 * total} <= set(
        estimated
    )
    for token, estimate in estimated.items():
        assert exact[token] >= 0.0045 * total
        assert abs(estimate - exact[token]) <= 0.0005 * total


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    lines = read_lines(spark, get_test_data_dir("sf0.1"))
    orders = read_orders(spark, get_test_data_dir("sf0.1"))
    duplicated_orders = (
        orders.union(orders).repartition(5).sortWithinPartitions(F.desc("customer_id"))
    )
    assert_rows_equal(
        estimate_city_reach(lines, duplicated_orders).drop("line_count"),
        estimate_city_reach(lines, orders).drop("line_count").collect(),
    )
    expected, actual = (
        estimate_trailing_year_customers(build_monthly_customer_sketches(df))
        for df in (orders, duplicated_orders)
    )
    assert_rows_equal(actual, expected.collect())


def test_includes_token_exactly_at_frequency_threshold(spark):
    text = " ".join(["edge"] * 7 + [f"word{i}" for i in range(1393)])
    assert_rows_equal(
        find_frequent_tokens(make_df(spark, NOTE_LINES, [{"line_text": text}])),
        [("edge", 7)],
    )
