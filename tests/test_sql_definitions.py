"""Test that every job with a SQL definition returns the same result as that query."""

import inspect

import pytest

from orderloom.cli import discover_jobs
from orderloom.plans import (
    changes,
    customers,
    deliveries,
    exports,
    extracts,
    invoices,
    notes,
    pricing,
    products,
    profiles,
    quality,
    revenue,
    shipping,
    warehouse,
)
from tests.support import assert_matches_sql, get_test_data_dir

DEFINITIONS = {
    changes.merge_order_changes: changes.MERGE_ORDER_CHANGES_SQL,
    changes.order_version_history: changes.ORDER_VERSION_HISTORY_SQL,
    changes.refresh_city_revenue: changes.REFRESH_CITY_REVENUE_SQL,
    customers.campaign_performance: customers.CAMPAIGN_PERFORMANCE_SQL,
    customers.cohort_retention: customers.COHORT_RETENTION_SQL,
    customers.customer_households: customers.CUSTOMER_HOUSEHOLDS_SQL,
    customers.customer_value: customers.CUSTOMER_VALUE_SQL,
    deliveries.file_delivery_audit: deliveries.FILE_DELIVERY_AUDIT_SQL,
    deliveries.quarantine_bad_rows: deliveries.QUARANTINE_BAD_ROWS_SQL,
    exports.export_city_revenue: exports.EXPORT_CITY_REVENUE_SQL,
    exports.export_lines_as_orc: exports.EXPORT_LINES_AS_ORC_SQL,
    exports.export_lines_as_parquet: exports.EXPORT_LINES_AS_PARQUET_SQL,
    exports.export_lines_by_city: exports.EXPORT_LINES_BY_CITY_SQL,
    extracts.announced_line_numbers: extracts.ANNOUNCED_LINE_NUMBERS_SQL,
    extracts.bulk_lines: extracts.BULK_LINES_SQL,
    extracts.doubled_units: extracts.DOUBLED_UNITS_SQL,
    extracts.line_ship_days: extracts.LINE_SHIP_DAYS_SQL,
    extracts.lines_priced_between: extracts.LINES_PRICED_BETWEEN_SQL,
    extracts.lines_shipped_on: extracts.LINES_SHIPPED_ON_SQL,
    extracts.lines_with_text_ids: extracts.LINES_WITH_TEXT_IDS_SQL,
    extracts.order_cities: extracts.ORDER_CITIES_SQL,
    extracts.selected_lines_with_city: extracts.SELECTED_LINES_WITH_CITY_SQL,
    extracts.unit_price_list: extracts.UNIT_PRICE_LIST_SQL,
    invoices.billed_revenue_by_product: invoices.BILLED_REVENUE_BY_PRODUCT_SQL,
    invoices.billed_taxes_by_month: invoices.BILLED_TAXES_BY_MONTH_SQL,
    invoices.billing_records: invoices.BILLING_RECORDS_SQL,
    invoices.billing_revenue_and_taxes: invoices.BILLING_REVENUE_AND_TAXES_SQL,
    invoices.client_statements: invoices.CLIENT_STATEMENTS_SQL,
    invoices.invoice_tax_audit: invoices.INVOICE_TAX_AUDIT_SQL,
    notes.token_frequencies: notes.TOKEN_FREQUENCIES_SQL,
    notes.token_positions: notes.TOKEN_POSITIONS_SQL,
    notes.tokens_to_table: notes.TOKENS_TO_TABLE_SQL,
    pricing.billing_by_month_and_band: pricing.BILLING_BY_MONTH_AND_BAND_SQL,
    pricing.line_charges: pricing.LINE_CHARGES_SQL,
    pricing.line_discount_bands: pricing.LINE_DISCOUNT_BANDS_SQL,
    pricing.priced_lines: pricing.PRICED_LINES_SQL,
    pricing.pricing_what_if: pricing.PRICING_WHAT_IF_SQL,
    pricing.rounded_line_prices: pricing.ROUNDED_LINE_PRICES_SQL,
    products.frequent_product_sets: products.FREQUENT_PRODUCT_SETS_SQL,
    products.price_elasticity: products.PRICE_ELASTICITY_SQL,
    products.product_pairs: products.PRODUCT_PAIRS_SQL,
    products.product_price_periods: products.PRODUCT_PRICE_PERIODS_SQL,
    products.product_revenue_classes: products.PRODUCT_REVENUE_CLASSES_SQL,
    products.top_products_per_city: products.TOP_PRODUCTS_PER_CITY_SQL,
    profiles.contact_entries: profiles.CONTACT_ENTRIES_SQL,
    profiles.contact_lookup: profiles.CONTACT_LOOKUP_SQL,
    profiles.customer_places: profiles.CUSTOMER_PLACES_SQL,
    profiles.matching_tags: profiles.MATCHING_TAGS_SQL,
    profiles.name_suffixes: profiles.NAME_SUFFIXES_SQL,
    profiles.profile_tuples: profiles.PROFILE_TUPLES_SQL,
    profiles.tag_counts: profiles.TAG_COUNTS_SQL,
    profiles.tag_entries: profiles.TAG_ENTRIES_SQL,
    profiles.tags_at: profiles.TAGS_AT_SQL,
    profiles.transformed_lists: profiles.TRANSFORMED_LISTS_SQL,
    quality.column_profile: quality.COLUMN_PROFILE_SQL,
    quality.dedupe_order_lines: quality.DEDUPE_ORDER_LINES_SQL,
    quality.join_key_audit: quality.JOIN_KEY_AUDIT_SQL,
    quality.line_total_mismatches: quality.LINE_TOTAL_MISMATCHES_SQL,
    quality.match_refunds: quality.MATCH_REFUNDS_SQL,
    quality.reconcile_order_totals: quality.RECONCILE_ORDER_TOTALS_SQL,
    quality.repair_order_addresses: quality.REPAIR_ORDER_ADDRESSES_SQL,
    quality.unit_price_outliers: quality.UNIT_PRICE_OUTLIERS_SQL,
    revenue.city_order_value: revenue.CITY_ORDER_VALUE_SQL,
    revenue.city_revenue_cleaned: revenue.CITY_REVENUE_CLEANED_SQL,
    revenue.loaded_city_revenue: revenue.LOADED_CITY_REVENUE_SQL,
    revenue.payment_mix: revenue.PAYMENT_MIX_SQL,
    revenue.revenue_rollup: revenue.REVENUE_ROLLUP_SQL,
    revenue.rolling_city_revenue: revenue.ROLLING_CITY_REVENUE_SQL,
    revenue.rounding_gap_by_city: revenue.ROUNDING_GAP_BY_CITY_SQL,
    revenue.state_monthly_growth: revenue.STATE_MONTHLY_GROWTH_SQL,
    revenue.unrounded_city_revenue: revenue.UNROUNDED_CITY_REVENUE_SQL,
    shipping.daily_backlog: shipping.DAILY_BACKLOG_SQL,
    shipping.lines_per_ship_day: shipping.LINES_PER_SHIP_DAY_SQL,
    shipping.shipping_delay_by_state: shipping.SHIPPING_DELAY_BY_STATE_SQL,
    warehouse.daily_orders: warehouse.DAILY_ORDERS_SQL,
    warehouse.lines_with_city: warehouse.LINES_WITH_CITY_SQL,
    warehouse.price_sheet_view: warehouse.PRICE_SHEET_VIEW_SQL,
    warehouse.publish_lines: warehouse.PUBLISH_LINES_SQL,
    warehouse.publish_orders: warehouse.PUBLISH_ORDERS_SQL,
    warehouse.row_counts: warehouse.ROW_COUNTS_SQL,
}
DEFINED_JOBS = [
    pytest.param(job, definition, id=job.__name__)
    for job, definition in DEFINITIONS.items()
]


def test_all_sql_definitions_are_covered():
    jobs_with_sql = {
        job
        for name, job in discover_jobs().items()
        if hasattr(inspect.getmodule(job), f"{name.upper()}_SQL")
    }
    assert jobs_with_sql == set(DEFINITIONS)


@pytest.mark.parametrize(("job", "definition"), DEFINED_JOBS)
def test_job_matches_sql_on_sample_data(spark, job, definition):
    data_dir = get_test_data_dir("sf0.01")
    result = job(spark, data_dir)
    assert_matches_sql(result, data_dir, definition, expect_rows=True)


@pytest.mark.parametrize(("job", "definition"), DEFINED_JOBS)
def test_job_matches_sql_on_edge_case_and_skewed_data(
    spark, as_if_large, odd_dir, job, definition
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, definition, expect_rows=True)


@pytest.mark.parametrize(("job", "definition"), DEFINED_JOBS)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, job, definition):
    assert_matches_sql(job(spark, empty_dir), empty_dir, definition)
