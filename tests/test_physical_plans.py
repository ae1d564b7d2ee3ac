"""Test the physical plan properties that job performance depends on."""

import re

import pytest

from orderloom.plans import (
    estimates,
    extracts,
    invoices,
    pricing,
    products,
    quality,
    revenue,
    warehouse,
)
from tests.support import assert_rows_equal, write_text


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_read_schemas(plan):
    return sorted(re.findall(r"ReadSchema: struct<(.*)>", plan))


def count_plan_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


def test_city_revenue_parses_only_required_fields(spark, tmp_path, plan_of):
    path = write_text(tmp_path / "delivery.txt", "header")
    plan = plan_of(revenue.city_revenue(spark, path, path))
    assert set(re.findall(r"fields#\d+\[(\d+)\]", plan)) == {"0", "1", "4", "7"}
    assert plan.count("split(") == 2
    assert "Python" not in plan


def test_predicates_are_pushed_down_to_scan(spark, odd_dir, plan_of):
    assert "GreaterThan(num_units,2)" in plan_of(
        extracts.selected_lines_with_city(spark, odd_dir)
    )


def test_unused_nested_fields_are_pruned(spark, odd_dir, plan_of):
    (schema,) = extract_read_schemas(
        plan_of(invoices.billing_revenue_and_taxes(spark, odd_dir))
    )
    assert "billing_schema" not in schema
    assert "invoice_date" not in schema


def test_rollup_adds_only_one_subtotal_shuffle_to_city_revenue_plan(
    spark, as_if_large, odd_dir, plan_of
):
    base_plan, rollup_plan = (
        plan_of(job(spark, odd_dir))
        for job in (revenue.loaded_city_revenue, revenue.revenue_rollup)
    )
    assert (
        count_plan_nodes(base_plan, "Scan parquet")
        == count_plan_nodes(rollup_plan, "Scan parquet")
        == 2
    )
    assert rollup_plan.count("hashpartitioning(level") == 1
    assert (
        count_plan_nodes(base_plan, "Exchange")
        == count_plan_nodes(rollup_plan, "Exchange") - 1
        == 4
    )


def test_bucketed_warehouse_tables_join_without_a_shuffle(
    spark, as_if_large, tmp_path, plan_of
):
    lines_path = write_text(
        tmp_path / "lines.txt",
        "header",
        *(f"1\t{order}\t\t\t\t\t\t1.5" for order in range(20)),
    )
    orders_path = write_text(
        tmp_path / "orders.txt",
        "header",
        *(f"{order}\t\t\t\tOstby" for order in range(20)),
    )
    warehouse.load_order_lines_table(
        spark, lines_path, "bucketed_lines", str(tmp_path / "it's here"), buckets=4
    )
    warehouse.load_orders_table(spark, orders_path, "bucketed_orders", buckets=4)
    result = warehouse.warehouse_city_revenue(
        spark, "bucketed_lines", "bucketed_orders"
    )
    assert re.findall(r"hashpartitioning\((\w+)", plan_of(result)) == ["city"]
    assert_rows_equal(result, [("Ostby", 30.0)])
    assert len(list(tmp_path.glob("it's here/*.parquet"))) == 4


def test_city_estimates_use_one_scan_per_table_and_one_join(
    spark, as_if_large, odd_dir, plan_of
):
    plan = plan_of(estimates.approx_city_customers(spark, odd_dir))
    assert [
        count_plan_nodes(plan, pattern)
        for pattern in ("Scan parquet", r"\w+Join", "Exchange")
    ] == [2, 1, 4]


def test_all_scenarios_are_priced_in_one_scan(spark, odd_dir, plan_of):
    assert extract_read_schemas(plan_of(pricing.pricing_what_if(spark, odd_dir))) == [
        "total_price:double"
    ]


def test_all_columns_are_profiled_in_one_scan_per_table(spark, odd_dir, plan_of):
    assert (
        count_plan_nodes(
            plan_of(quality.column_profile(spark, odd_dir)), "Scan parquet"
        )
        == 2
    )


def test_top_products_apply_window_group_limit_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(products.top_products_per_city(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [pricing.priced_lines, extracts.sample_whole_orders, quality.line_total_mismatches],
)
def test_row_level_jobs_do_not_shuffle(spark, odd_dir, plan_of, job):
    assert count_plan_nodes(plan_of(job(spark, odd_dir)), "Exchange") == 0
