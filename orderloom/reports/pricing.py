"""Pricing reports: per-line bills, monthly summaries and tariff scenario comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.functions.money import round_to_cents, rounded_total, to_ticks
from orderloom.functions.pricing import (
    CURRENT_BANDS,
    CURRENT_TARIFF,
    RISING_BANDS,
    Tariff,
)

# Default line filters: more than UNIT_LIMIT units, shipped on one of these days of the month.
UNIT_LIMIT = 2
SHIP_DAYS = (1, 15, 30)

WHAT_IF_TARIFFS = (
    Tariff("current", CURRENT_BANDS, 0.175),
    Tariff("current", CURRENT_BANDS, 0.2),
    Tariff("rising", RISING_BANDS, 0.175),
    Tariff("rising", RISING_BANDS, 0.2),
)


def is_bulk(unit_limit: int = UNIT_LIMIT) -> Column:
    """Return a predicate for lines with more than ``unit_limit`` units."""
    return F.col("num_units") > unit_limit


def ships_on(days: Sequence[int] = SHIP_DAYS) -> Column:
    """Return a predicate for lines shipped on one of the given days of the month."""
    return F.dayofmonth("ship_date").isin(list(days))


def price_sheet(lines: DataFrame, tariff: Tariff = CURRENT_TARIFF) -> DataFrame:
    """Return each line with its discount and bill, using the printed price sheet's column names.

    ``TotalPrice`` is rounded to cents, but the discount and bill are computed from the unrounded price.
    """
    price = F.col("total_price")
    return lines.select(
        F.col("order_id").alias("OrderId"),
        F.col("unit_price").alias("Unit price"),
        F.col("num_units").alias("NumUnits"),
        round_to_cents(price).alias("TotalPrice"),
        F.col("order_line").cast("string").alias("OrderLine"),
        F.dayofmonth("ship_date").alias("ShipDayOfMonth"),
        tariff.promo_rate(price).alias("Promo"),
        tariff.promo_amount(price).alias("PromoAmount"),
        tariff.bill(price).alias("TotalBill"),
    )


def summarize_by_month_and_band(
    lines: DataFrame, tariff: Tariff = CURRENT_TARIFF
) -> DataFrame:
    """Aggregate line count, revenue, discounts, tax and bills per billing month and price band.

    Amounts are null for unpriced lines.
    """
    price = F.col("total_price")
    return lines.groupBy(
        month_start("bill_date").alias("bill_month"),
        tariff.band_name(price).alias("band"),
    ).agg(
        F.count("*").alias("line_count"),
        rounded_total(F.sum(to_ticks(price))).alias("revenue"),
        F.sum(tariff.promo_amount(price)).alias("promo_amount"),
        F.sum(tariff.tax(price)).alias("tax"),
        F.sum(tariff.bill(price)).alias("total_bill"),
    )


def compare_tariff_scenarios(
    lines: DataFrame,
    scenarios: Sequence[Tariff] = WHAT_IF_TARIFFS,
    baseline: Tariff = CURRENT_TARIFF,
) -> DataFrame:
    """Sum bills and discounts over priced lines for each scenario, and count bills that differ from the baseline.

    All scenarios are computed as columns of one aggregation, so lines are scanned once with no row fan-out.
    """
    price = F.col("total_price")
    priced_lines = lines.filter(price.isNotNull()).select(
        price,
        baseline.bill(price).alias("baseline"),
        *(tariff.bill(price).alias(f"bill_{i}") for i, tariff in enumerate(scenarios)),
    )
    scenario_aggs = (
        F.struct(
            F.lit(tariff.scheme).alias("scheme"),
            F.lit(round(tariff.tax_rate * 1000)).alias("tax_per_mille"),
            F.sum(f"bill_{i}").alias("total_bill"),
            F.sum(tariff.promo_amount(price)).alias("promo_amount"),
            F.count_if(F.col(f"bill_{i}") != F.col("baseline")).alias("changed_lines"),
        )
        for i, tariff in enumerate(scenarios)
    )
    return priced_lines.agg(F.array(*scenario_aggs).alias("outcomes")).select(
        F.inline("outcomes")
    )
